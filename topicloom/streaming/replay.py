"""Backfill by replaying a stored table of incoming lines through a streaming job in arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.sources.files import publish_table
from topicloom.streaming.line_stream import LineStream


def split_by_arrival(lines: DataFrame, n: int) -> list[DataFrame]:
    """Split the lines into ``n`` consecutive ``arrived_at`` ranges. The range filters are pushed down to the scan."""
    min_ts, max_ts = lines.agg(
        F.unix_micros(F.min("arrived_at")), F.unix_micros(F.max("arrived_at"))
    ).first()
    if min_ts is None:
        return [lines]
    bounds = [
        F.timestamp_micros(F.lit(min_ts + (max_ts + 1 - min_ts) * i // n))
        for i in range(n + 1)
    ]
    arrived_at = F.col("arrived_at")
    return [
        lines.filter((arrived_at >= start) & (arrived_at < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def replay(lines: DataFrame, job: LineStream, deliveries: int) -> None:
    """Split the lines into ``deliveries`` batches and write them to the job's input directory one at a time.

    The job starts and stops for each batch, as it would under a scheduler, so it always resumes
    from its checkpoint.
    """
    input_path = f"{job.folder}/inbox"
    for batch_df in split_by_arrival(lines, deliveries):
        batch_df.write.mode("append").parquet(input_path)
        job.start(input_path).awaitTermination()


def replay_continuously(
    lines: DataFrame, job: LineStream, deliveries: int, between: Callable[[], None]
) -> None:
    """Replay the lines in ``deliveries`` batches through a single long-running query.

    ``between`` is called after each batch is processed to simulate the interval before the next one.
    """
    input_path = f"{job.folder}/inbox"
    query = job.start(f"{input_path}/*", every="100 milliseconds")
    try:
        for index, batch_df in enumerate(split_by_arrival(lines, deliveries)):
            publish_table(
                batch_df, f"{job.folder}/landing/{index}", f"{input_path}/{index}"
            )
            query.processAllAvailable()
            between()
    finally:
        query.stop()
