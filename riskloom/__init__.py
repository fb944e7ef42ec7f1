"""riskloom: fraud-risk analytics on Spark.

Loads nested listing records, splits them reproducibly, profiles them, derives
tabular, time and text features, trains and compares models, and scores a live
feed into a ranked review list, all with DataFrames, ``pyspark.ml`` and
Structured Streaming.

Layout:

* ``functions``  - stateless ``Column`` builders (labels, flags, arrays, HTML, time)
* ``operators``  - DataFrame operators and ``pyspark.ml`` stages (splits, rollups,
  profiling, TF-IDF, neighbours, learners)
* ``sources``    - readers and writers for the project's tables and file layouts
* ``plans``      - end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame
* ``streaming``  - Structured Streaming jobs over the live feed
"""

__version__ = "0.1.0"
