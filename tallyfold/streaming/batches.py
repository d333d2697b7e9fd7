"""Helpers for reading file streams and committing each micro-batch as one store version.

Every job here must count arbitrarily late rows, so a watermark could never evict its state.
State is therefore kept in the published tables, where a batch rewrites only the partitions it
affects, rather than in the executors' state stores, which would have to hold the full history.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfold.sources.schemas import get_schema
from tallyfold.sources.store import Draft, TableStore


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `input_dir`, oldest first, using the table's declared schema."""
    reader = spark.readStream.schema(get_schema(table_name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def build_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every `interval` (e.g. '1 minute'), or uses `availableNow` if none is given."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def publish_each_batch(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[Draft, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Write each micro-batch to a draft with `process_batch` and publish it. A store supports only one stream.

    The batch ID is committed atomically with the tables. If Spark replays a committed batch after a
    restart, it is skipped, which gives exactly-once semantics.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        last_batch_id = draft.notes.get("stream_batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{store.root} is at batch {last_batch_id}, but its checkpoint is at {batch_id}."
            )
        if batch_id > last_batch_id:
            process_batch(draft, batch_df)
            draft.notes["stream_batch"] = batch_id
            draft.publish()

    return (
        build_stream_writer(stream_df, f"{store.root}/_stream", interval)
        .foreachBatch(publish_batch)
        .start()
    )
