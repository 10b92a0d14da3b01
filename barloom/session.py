"""Spark session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session clock (bar times are naive UTC),
# adaptive execution for runtime re-planning of joins and skewed partitions,
# and Arrow for the few grouped pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "barloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and store tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Jobs
    never invent a machine-local folder; a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one intermediate feeds several branches of a job (and where a
    lost executor must not force recomputing a long plan).  The files go to
    the shared folder named by ``spark.checkpoint.dir``.  The shuffle files
    behind them are freed at once; Spark makes them again should ``df`` itself
    be read later.
    """
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return stored
