"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the warehouse jobs rely on.  AQE re-plans joins and coalesces
# shuffle partitions at run time and splits skewed join partitions (one
# customer may own a large share of all orders).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def local_session(app: str = "starloom", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, event_log_dir: str | None = None) -> SparkSession:
    """A local session with the warehouse settings, the UI off and a checkpoint folder."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if event_log_dir:
        builder = (builder.config("spark.eventLog.enabled", "true")
                   .config("spark.eventLog.dir", event_log_dir))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for materialized intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``, read from the session, so
    that every executor can reach it and it survives executor loss.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared scratch folder and return it."""
    root = scratch_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings cannot change on a running session; keep the cluster's value.
            pass


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers.

    Pandas-based steps (streaming state, heavy-hitter summaries) run this
    package's functions on executors.  When the package is not installed
    there, it is zipped on the driver and distributed with ``addPyFile``,
    once per Spark application.
    """
    import os
    import shutil
    import tempfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="starloom-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "starloom"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="starloom")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
