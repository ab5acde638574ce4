"""The dated lake, file listings and profiles, catalog tables, compaction and replay."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saleslake.functions.calendar import partition_prefix, utc_date
from saleslake.sources import lake, queue

T0 = dt.datetime(2024, 1, 15, 23, 59, 59, tzinfo=dt.timezone.utc)


def landed(spark, odd, scratch, max_rows=50):
    events = lake.with_partition(queue.sales_events(spark.read.parquet(f"{odd}/mensagens_venda.parquet")))
    lake.write_partitioned(events, f"{scratch}/filas", max_rows_per_file=max_rows)
    return f"{scratch}/filas", events


def test_round_trip_listing_and_profiles(spark, odd, scratch):
    path, events = landed(spark, odd, scratch)
    back = lake.read_lake(spark, path)
    assert back.count() == events.count()
    files = lake.list_files(spark, path)
    per_day = {r.dt: r.n for r in files.groupBy("dt").agg(F.sum("linhas").alias("n")).collect()}
    assert per_day == {r.dt: r["count"] for r in events.groupBy("dt").count().collect()}
    assert files.agg(F.max("linhas"), F.min("linhas")).first() == (50, 1) or files.agg(F.max("linhas")).first()[0] <= 50
    profile = lake.batch_profile(spark, path)
    gaps = profile.groupBy("dt").agg(F.count("*").alias("n"), F.max("ordem").alias("m")).where("n != m").count()
    assert gaps == 0
    assert {r.colunas for r in profile.collect()} == {",".join(queue.EVENT_COLUMNS)}
    first = lake.first_file_profile(spark, path, "2024-01-15").first()
    assert first.column_names == list(queue.EVENT_COLUMNS) and 1 <= first.num_rows <= 50
    rows_first = lake.first_file(spark, path, "2024-01-15").count()
    assert rows_first == first.num_rows
    for read in (lake.read_day, lake.first_file, lake.first_file_profile):
        assert read(spark, path, "2031-01-01").count() == 0


def test_profile_of_many_small_files_opens_each_once_in_few_tasks(spark, scratch, monkeypatch):
    path, days = f"{scratch}/pequenos", [dt.date(2024, 1, 15), dt.date(2024, 1, 16)]
    for n, day in enumerate(days, 1):
        rows = spark.range(6 * n).select(F.col("id").alias("evento_id"), F.lit(day).alias("dt"))
        rows.repartition(6).write.mode("append").partitionBy("dt").option("maxRecordsPerFile", 1).parquet(path)
    monkeypatch.setattr(lake, "FOOTER_TASKS_PER_CORE", 1)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1")  # a partition for each file
        tasks = lake.file_columns(spark, path).rdd.getNumPartitions()
        profile = sorted(map(tuple, lake.batch_profile(spark, path).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert tasks == spark.sparkContext.defaultParallelism
    assert profile == [(day, k, 1, "evento_id") for n, day in enumerate(days, 1) for k in range(1, 6 * n + 1)]


def test_partition_filter_reaches_the_scan(spark, odd, scratch):
    path, _ = landed(spark, odd, scratch)
    plan = lake.read_day(spark, path, "2024-01-15")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "2024-01-15" in plan


def test_utc_day_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(T0,)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = df.select(utc_date("t").alias("d"), partition_prefix("t", "s3://lago/filas").alias("p")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.d == dt.date(2024, 1, 15) and row.p == "s3://lago/filas/dt=2024-01-15/"


def test_store_etl_rerun_replaces_only_its_days(spark, odd, scratch):
    from saleslake.plans.etl import run_store_export_etl

    lines = spark.read.parquet(f"{odd}/exportacao_vendas.parquet")
    customers = spark.read.parquet(f"{odd}/consumidores.parquet")
    products = spark.read.parquet(f"{odd}/produtos.parquet")
    target, quarantine = f"{scratch}/resumo", f"{scratch}/quarentena"
    first = sorted(map(str, run_store_export_etl(lines, customers, products, target, quarantine).collect()))
    again = sorted(map(str, run_store_export_etl(lines, customers, products, target, quarantine).collect()))
    assert first == again
    files_before = {(r.dt, r.caminho) for r in lake.list_files(spark, target).collect()}
    one_file = lines.where(F.col("arquivo").contains("vendas_2024-02-01"))
    covered = {r.dt for r in run_store_export_etl(one_file, customers, products, f"{scratch}/so_um", f"{scratch}/q2").select("dt").distinct().collect()}
    run_store_export_etl(one_file, customers, products, target, quarantine)
    files_after = {(r.dt, r.caminho) for r in lake.list_files(spark, target).collect()}
    assert {f for f in files_before if f[0] not in covered} == {f for f in files_after if f[0] not in covered}
    assert spark.read.parquet(quarantine).where(F.col("motivo").isNull()).count() == 0


def test_the_default_day_is_today(spark, scratch, monkeypatch):
    monkeypatch.setattr(lake, "today_utc", lambda: dt.date(2024, 1, 16))
    rows = spark.range(4).select("id", F.expr("date_add(DATE'2024-01-15', int(id % 2))").alias("dt"))
    lake.write_partitioned(rows, f"{scratch}/dias")
    assert {r.id for r in lake.read_day(spark, f"{scratch}/dias").collect()} == {1, 3}
    assert {r.id for r in lake.first_file(spark, f"{scratch}/dias").collect()} <= {1, 3}
    assert lake.first_file_profile(spark, f"{scratch}/dias").first().dt == dt.date(2024, 1, 16)
