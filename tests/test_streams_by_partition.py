"""Streams that read the queue one partition at a time, restarted midway, land what a batch job finds.

Reading a whole partition before the next makes every later message days older
than the newest one seen, like a consumer that lags on one partition.
"""

import pytest
from pyspark.sql import functions as F

from saleslake.functions.text import is_json, is_json_object
from saleslake.plans.sales import queue_event_parse
from saleslake.sources import queue


@pytest.fixture(scope="module")
def by_partition(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("partitions"))
    messages = spark.read.parquet(f"{data_dir}/sf0.001/mensagens_venda.parquet")

    def write(partitions):
        for p in partitions:
            messages.where(F.col("particao") == p).coalesce(1).write.mode("append").parquet(folder)

    def read():
        return spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(folder)

    return write, read


def test_text_behind_a_json_value_is_an_error(spark):
    cases = {
        '{"a": 1}': True, ' {"a": [1, 2]} ': True, '{"a": {"b": 1}, "c": 2}': True, '{"a": 1} xyz': False, '{"a": 1}}': False,
        '{"a": 1}]': False, '{"a": 1}, {"a": 2}': False, '{"a": 1}, "b": 2': False, '{"a": 1}] x [{}': False, '{"a": ': False, "": False,
    }
    df = spark.createDataFrame([(text,) for text in cases], "t string")
    assert {r.t: bool(r.ok) for r in df.select("t", is_json_object("t").alias("ok")).collect()} == cases
    assert df.limit(1).select(is_json("t").alias("ok")).first().ok
