"""Streaming jobs: late events, restarts on the same checkpoint, and equality with batch results.

The queue messages below are made up for the test.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from saleslake.sources import lake, queue
from saleslake.streaming import ingest, sources

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def write_step(spark, folder, step, seconds, first_offset):
    rows = []
    for i, s in enumerate(seconds):
        when = T0 + dt.timedelta(seconds=s)
        payload = (
            f'{{"evento_id": {first_offset + i}, "categoria": "Bebidas", "quantidade": 1, "valor_total": 10,'
            f' "data_venda": "{when.strftime("%Y-%m-%dT%H:%M:%SZ")}"}}'
        )
        rows.append((first_offset + i, 0, "1", payload, when + dt.timedelta(seconds=1), None))
    spark.createDataFrame(rows, queue.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/lote{step}")
    # the stream reads plain files from one folder, one new file per step
    part = [f for f in os.listdir(f"{folder}/lote{step}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/lote{step}/{part}", f"{folder}/mensagens_{step}.parquet")


def stream(spark, folder):
    return spark.readStream.schema(queue.MESSAGE_SCHEMA).option("pathGlobFilter", "mensagens_*.parquet").parquet(folder)


def sink_counts(spark, path):
    rows = spark.read.schema("window_start timestamp, qtd_eventos long, dt date").parquet(path).collect()
    return {int((r.window_start.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()): r.qtd_eventos for r in rows}


def test_ingest_restart_adds_no_duplicates(spark, scratch):
    src, lake_path, chk = f"{scratch}/src", f"{scratch}/lake", f"{scratch}/chk"
    os.makedirs(src)
    write_step(spark, src, 0, list(range(0, 120, 2)), 1)
    ingest.start_event_ingest(stream(spark, src), lake_path, chk).awaitTermination()
    ingest.start_event_ingest(stream(spark, src), lake_path, chk).awaitTermination()
    write_step(spark, src, 1, [130, 140], 100)
    ingest.start_event_ingest(stream(spark, src), lake_path, chk).awaitTermination()
    landed = spark.read.parquet(lake_path)
    assert landed.count() == 62 and landed.select("evento_id").distinct().count() == 62
    assert landed.groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0] <= 50


def test_stream_dedup_equals_batch_events(spark, odd, scratch):
    from tests.oracle import assert_same

    src = spark.readStream.schema(queue.MESSAGE_SCHEMA).option("pathGlobFilter", "mensagens_venda.parquet").parquet(odd)
    ingest.start_dedup_ingest(src, f"{scratch}/lake", f"{scratch}/chk").awaitTermination()
    got = lake.read_lake(spark, f"{scratch}/lake").drop("dt")
    assert_same(got, odd, queue.QUEUE_EVENT_PARSE_SQL)


def test_table_stream_reads_a_file_or_a_folder_of_files(spark, scratch):
    os.makedirs(f"{scratch}/one")
    spark.range(10).repartition(2).write.parquet(f"{scratch}/many/ids.parquet")
    spark.range(10).coalesce(1).write.parquet(f"{scratch}/written")
    part = [f for f in os.listdir(f"{scratch}/written") if f.endswith(".parquet")][0]
    os.rename(f"{scratch}/written/{part}", f"{scratch}/one/ids.parquet")
    for kind in ("one", "many"):
        stream = sources.table_stream(spark, f"{scratch}/{kind}", "ids", "id bigint")
        writer = stream.writeStream.option("checkpointLocation", f"{scratch}/{kind}_chk").trigger(availableNow=True)
        writer.format("parquet").start(f"{scratch}/{kind}_out").awaitTermination()
        assert sorted(r.id for r in spark.read.parquet(f"{scratch}/{kind}_out").collect()) == list(range(10))
