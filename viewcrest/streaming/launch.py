"""Checkpoint, trigger and state store setup for streaming queries."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Per-page state outgrows the JVM heap, so use RocksDB unless the session overrides it.
_DEFAULT_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that triggers at `trigger_interval`, such as "5 minutes".

    Without an interval, the query processes all available input and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    unset_keys = [
        key for key in _DEFAULT_STATE_STORE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _DEFAULT_STATE_STORE_CONF[key])
    try:
        # The query copies the session config on start, so the defaults can be unset afterwards.
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/_checkpoint"
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
