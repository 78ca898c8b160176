"""Spark session settings the library relies on, and the shared state folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with skew
# handling, and "last entry wins" when a map is built from repeated keys.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "merchantlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on for an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.mapKeyDedupPolicy"):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and staged tables.

    Taken from ``spark.checkpoint.dir`` as the cluster configures it (or the
    checkpoint folder already registered on the context).  Only a local-mode
    session without either gets a fresh private folder, registered as its
    checkpoint folder, so a cluster job never falls back to a machine-local
    path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stream state and staging")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="merchantlake-state-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the state root for one run of a job."""
    import uuid

    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
