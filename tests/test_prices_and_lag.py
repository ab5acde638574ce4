"""Price history and consumer lag against their SQL statements, on clean and on dirty tables."""

import pytest
from pyspark.sql import functions as F

from saleslake.operators import lag
from saleslake.plans import lake
from tests.oracle import assert_same


@pytest.mark.parametrize("range_messages", [7, lag.RANGE_MESSAGES])
def test_consumer_lag(spark, odd, range_messages):
    tables = [spark.read.parquet(f"{odd}/{name}.parquet") for name in ("mensagens_venda", "confirmacoes_lago")]
    # Large offsets stay exact as text; a column with nulls would turn into floats.
    got = lag.consumer_lag(*tables, range_messages).withColumn("deslocamento_lago", F.col("deslocamento_lago").cast("string"))
    as_text = "SELECT * REPLACE (CAST(deslocamento_lago AS VARCHAR) AS deslocamento_lago)"
    assert_same(got, odd, f"{as_text} FROM ({lake.QUEUE_CONSUMER_LAG_SQL})")
