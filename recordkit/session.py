"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution (partition coalescing and skew-join splitting at
# run time), RocksDB-backed streaming state (the dedupe state holds one digest per distinct row and
# can outgrow executor memory), and UTC for any zone-dependent display. JSON objects with a repeated
# member keep its last value when parsed into VARIANT, as common JSON parsers do; without this a
# posted body with a repeated member is judged not to be JSON.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "recordkit", checkpoint_dir: str | None = None,
                  master: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; ``checkpoint_dir`` must be shared storage on a cluster."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
