"""Helpers for running streaming queries over landed feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.sources.landed import Feed

FILES_PER_BATCH = 2_000


def read_feed_stream(
    spark: SparkSession, data_dir: str, feed: str, files_per_batch: int
) -> DataFrame:
    """Stream the feed's files in place, oldest first. A restarted query reads only unprocessed files."""
    return Feed.find(spark, data_dir, feed).stream(files_per_batch)


def for_each_batch(
    df: DataFrame,
    output_dir: str,
    name: str,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, checkpointing to ``checkpoints/<name>``.

    A restart may replay the last batch, so ``process_batch`` must be idempotent.
    """
    writer = df.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{output_dir}/checkpoints/{name}"
    ).start()


def await_termination(query: StreamingQuery) -> None:
    """Wait until the query ends or fails. If the wait is interrupted, stop the query."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
