"""Helpers for creating a SparkSession and reading its configuration."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied on a cluster unless overridden at submit time.
CLUSTER_DEFAULTS = {
    # Some streams keep state per post or per subject, which can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session on `local_cores` threads, or on the cluster specified by spark-submit.

    Job results do not depend on these settings, so any session can be used.
    """
    builder = SparkSession.builder.appName("zonelake")
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
        builder = builder.config("spark.driver.memory", f"{local_cores}g")
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    if not is_local_mode(spark):
        for key, value in CLUSTER_DEFAULTS.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Check whether all tasks run on this machine and can access its local filesystem."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions.

    Passing this to `repartition` prevents AQE from coalescing partitions that are small but
    expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
