"""Streaming sinks that process all available input and then stop. The next run resumes from the same checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from claimrisk.session import temporary_defaults
from claimrisk.sources.versions import TABLE, StoredTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to_table(stream: DataFrame, folder: str) -> DataFrame:
    """Append each row exactly once to a Parquet table in ``folder``, and return that table."""
    path = f"{folder}/{TABLE}"
    _run_until_caught_up(
        stream, stream.writeStream.format("parquet").option("path", path), folder
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def apply_batches(
    stream: DataFrame, batch_fn: Callable[[str, DataFrame], None], folder: str
) -> None:
    """Call ``batch_fn`` with each micro-batch's name and new or updated rows. Names are stable across restarts."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: batch_fn(f"batch-{batch_id}", df)
    )
    _run_until_caught_up(stream, writer, folder)


def load_stream_into_table(table: StoredTable, stream: DataFrame, folder: str) -> None:
    """Apply each micro-batch of a stateful stream to ``table`` as one load."""

    def write_batch(batch_name: str, batch_df: DataFrame) -> None:
        if batch_name in table.loads():
            # The batch was written before an interruption. It must still be executed for its state to be committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.apply(batch_name, batch_df)

    apply_batches(stream, write_batch, folder)


def _run_until_caught_up(
    stream: DataFrame, writer: DataStreamWriter, folder: str
) -> None:
    with temporary_defaults(stream.sparkSession, ROCKSDB_STATE_SETTINGS):
        query = (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
