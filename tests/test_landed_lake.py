"""A lake landed by a stream can be registered, compacted and replayed, and takes later batches."""

import os

from pyspark.sql import functions as F
from saleslake.sources import lake
from saleslake.sources.files import add_files


def test_moving_a_batch_again_adds_nothing(spark, scratch):
    rows = spark.range(6).select("id", F.expr("date_add(DATE'2024-01-01', int(id % 2))").alias("dt"))
    rows.repartition(3).write.partitionBy("dt").parquet(f"{scratch}/staged")
    one = f"{scratch}/staged/dt=2024-01-01"
    held = {f: open(f"{one}/{f}", "rb").read() for f in os.listdir(one) if f.endswith(".parquet")}
    add_files(spark, f"{scratch}/staged", f"{scratch}/lake")
    # A store that copies and then deletes may leave moved files behind.
    os.makedirs(one, exist_ok=True)
    for file, data in held.items():
        with open(f"{one}/{file}", "wb") as f:
            f.write(data)
    add_files(spark, f"{scratch}/staged", f"{scratch}/lake")
    assert sorted(r.id for r in lake.read_lake(spark, f"{scratch}/lake").collect()) == list(range(6))
