"""Repeat-call flags over a stream of call files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ivrlake.operators.repeats import eligible_calls
from ivrlake.session import ensure_utc
from ivrlake.sources.schemas import IVR_CALLS
from ivrlake.streaming.repeat_flags import merge_repeat_flags, read_repeat_flags


def run_repeat_calls_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    buckets: int = 16,
    files_per_batch: int = 1,
    hot_rows: int | None = None,
) -> DataFrame:
    """Read call files under ``source`` as a stream and keep ``table``'s flags current.

    Files are taken oldest first, ``files_per_batch`` per micro-batch, with the
    declared call schema. Each micro-batch merges its eligible calls into the
    flags table (see ``merge_repeat_flags``). A merge is idempotent, so a
    micro-batch replayed after a failure leaves the same table, and the
    stream's checkpoint makes a restart resume after the last committed batch.
    Runs until the files present at start are consumed and returns the table.
    """
    ensure_utc(spark)
    calls = (
        spark.readStream.schema(IVR_CALLS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_repeat_flags(batch.sparkSession, table, eligible_calls(batch), buckets=buckets, hot_rows=hot_rows)

    query = (
        calls.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_repeat_flags(spark, table)
