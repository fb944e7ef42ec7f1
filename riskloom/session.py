"""Session helpers: recommended settings and the shared work folder.

Jobs that write intermediate tables, models or stream checkpoints put them in a
folder below ``spark.checkpoint.dir``, the shared location a cluster names for
lineage cuts. Only when the session has no such setting (a laptop or a test) do
we create a private folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings a job session should carry. Adaptive execution re-plans joins and
#: coalesces small shuffle partitions at run time; skew-join handling splits hot
#: partitions; the session time zone is pinned so date parts are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "riskloom", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate output.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise creates a
    private folder once per session and registers it as the checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir returns a per-application subfolder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="riskloom-")
    sc.setCheckpointDir(os.path.join(local, "checkpoints"))
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below :func:`work_dir` for one job run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession):
    """What is written inside removes its shuffle files at once, not when the driver next collects its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (date and time parts are defined in UTC)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas UDFs and
    ``mapInPandas``): zip it once per application into the shared work folder and
    register it with ``addPyFile``."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    target_dir = work_dir(spark)
    if "://" in target_dir and not target_dir.startswith("file:"):
        target_dir = tempfile.mkdtemp(prefix="riskloom-pkg-")
    target_dir = target_dir.replace("file:", "")
    os.makedirs(target_dir, exist_ok=True)
    path = os.path.join(target_dir, f"riskloom-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("riskloom", os.path.relpath(full, root)))
    sc.addPyFile(path)
    _SHIPPED.add(key)
