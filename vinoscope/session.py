"""Session helpers: a tuned SparkSession and a shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_spark(app_name: str = "vinoscope", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with UTC time, AQE and Arrow enabled; extra settings override."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``, which on a cluster must name shared
    storage. Without the setting, a folder that the caller gave to
    ``SparkContext.setCheckpointDir`` is used; failing that, a session whose
    driver and executors share one machine (``local[...]``) gets a fresh folder,
    and any other session an error.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vinoscope-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, eager: bool = True):
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where one expensive intermediate feeds several outputs, so that a lost
    executor recomputes from the checkpoint rather than from the sources.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def ship_library() -> None:
    """Send this package's functions to Python workers by value.

    Pandas UDFs defined here call helpers of this package; registering the
    package with Spark's pickler makes each task carry that code, so workers
    need no installed copy of the library.
    """
    from pyspark import cloudpickle

    import vinoscope

    cloudpickle.register_pickle_by_value(vinoscope)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked through Hadoop's file system API (any storage Spark reads)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
