"""Training-corpus operators: filtering, de-duplication, decontamination, token counts and packing.

Every module holds one operator that takes DataFrames, and a job of ``(spark, data_dir)``
that applies it to a whole table. Operators read only the columns they name, so further
columns of any name do no harm; null texts count as empty.
"""
