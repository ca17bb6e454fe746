"""Where jobs write their tables and checkpoints, and a local session for tests and trials."""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.barwise.outputDir"


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write.

    ``spark.barwise.outputDir`` when set, else a ``barwise`` folder in the
    session's warehouse directory, which a cluster points at shared storage.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/barwise"


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``), else one under the output root."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else output_path(spark, "_checkpoints")


def local_session(
    app: str = "barwise", cores: str = "*", shuffle_partitions: int = 8, conf: dict[str, str] | None = None
) -> SparkSession:
    """A local session with the settings the jobs expect: UTC, AQE on, UI off; ``conf`` adds settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (conf or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
