"""Queue to lake: land sales events, raw or deduplicated, in the dated Parquet lake.

A landed lake is plain Parquet folders: days can be replayed, compacted and
registered in a catalog like those of any other lake.  Ids seen stay in
the deduplication state without a time limit: a queue partition may lag behind
the others by any time, and its messages must still land.  Use the RocksDB state
store, which keeps that state on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.functions.calendar import utc_date
from saleslake.sources import queue
from saleslake.sources.files import add_files, exists, make_folder, remove_folder

#: Tasks of a micro-batch that write to the same day at most.
TASKS_PER_DAY = 8


def event_rows(valid: DataFrame) -> DataFrame:
    return valid.select(*queue.EVENT_COLUMNS, utc_date("data_venda").alias("dt"))


def landed_messages(messages: DataFrame) -> DataFrame:
    """Valid messages, each offset once (a verbatim re-read shares offset and publish time)."""
    valid = queue.parse_messages(messages).where(F.col("motivo").isNull())
    return valid.dropDuplicates(["deslocamento"])


def unique_events(messages: DataFrame) -> DataFrame:
    """Valid messages, each evento_id once however many retries or re-reads it has.

    Retries repeat the payload byte for byte, so any copy yields the same row.
    A sale that reaches the queue days late still lands, once, in the day it happened.
    """
    valid = queue.parse_messages(messages).where(F.col("motivo").isNull())
    return valid.dropDuplicates(["evento_id"])


def write_lake_stream(
    rows: DataFrame,
    lake: str,
    checkpoint: str,
    max_rows_per_file: int | None = None,
    available_now: bool = True,
    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append a stream with a ``dt`` column to a dated Parquet lake, each micro-batch exactly once.

    A batch is first written whole under the checkpoint, then its files move to
    their days.  A batch that runs again after a failure finds its finished files
    and only moves those that are left.  ``prepare`` may change a batch, given its
    number, before it is written.  Lake and checkpoint must be in one file
    system.
    """
    spark = rows.sparkSession
    staged: list[str] = []
    make_folder(spark, lake)

    def land(batch: DataFrame, batch_id: int) -> None:
        folder = f"{checkpoint.rstrip('/')}/lotes/{batch_id}"
        if not exists(spark, f"{folder}/_SUCCESS"):
            rows_in = batch.persist() if prepare else batch
            batch = prepare(rows_in, batch_id) if prepare else batch
            # Few tasks write to each day, so that small batches do not leave a file for every task.
            part = F.pmod(F.xxhash64(*batch.columns), F.lit(TASKS_PER_DAY))
            writer = batch.repartition("dt", part).write.mode("overwrite").partitionBy("dt")
            if max_rows_per_file:
                writer = writer.option("maxRecordsPerFile", max_rows_per_file)
            writer.parquet(folder)
            staged.append(folder)
            if prepare:
                rows_in.unpersist()
        add_files(spark, folder, lake)
        # Spark has recorded every earlier batch as done, so their empty folders can go.
        while staged and staged[0] != folder:
            remove_folder(spark, staged.pop(0))

    writer = rows.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(land)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_event_ingest(
    messages: DataFrame, lake: str, checkpoint: str, max_rows_per_file: int = 50, available_now: bool = True
) -> StreamingQuery:
    """Land every valid message (retries included) as one event row, in files of at most 50 rows."""
    return write_lake_stream(event_rows(landed_messages(messages)), lake, checkpoint, max_rows_per_file, available_now)


def start_dedup_ingest(messages: DataFrame, lake: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land each sales event exactly once."""
    return write_lake_stream(event_rows(unique_events(messages)), lake, checkpoint, None, available_now)
