"""Session settings and storage locations.

Jobs never assume a machine-local folder: published tables live under the
session's warehouse directory and lineage is cut with reliable checkpoints in
the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC semantics for calendar arithmetic and
# adaptive execution for runtime coalescing, skew splitting and broadcast
# conversion based on measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

DATABASE = "rupeeline"


def build_local_session(app_name: str = "rupeeline", cores: int | str = "*",
                        shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session for tests and timing runs, with the UI switched off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of published tables: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def source_namespace(root: str) -> str:
    """Folder name for the tables built from one landing root: its last part plus a short digest."""
    import hashlib
    clean = root.rstrip("/")
    return f"{clean.rsplit('/', 1)[-1]}-{hashlib.sha1(clean.encode()).hexdigest()[:8]}"


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of a published table built from the landing folder ``root``."""
    return f"{warehouse_dir(spark)}/{DATABASE}.db/{source_namespace(root)}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` when the cluster names one; only when it is
    unset (local runs) a folder under the warehouse is chosen and recorded.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{warehouse_dir(spark)}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def ensure_utc(spark: SparkSession) -> None:
    """Calendar functions (month truncation, date casts) follow the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
