"""Global positions and quantile groups computed without a single-task window."""

import random

import pandas as pd
from pyspark.sql import functions as F

from saleslake.operators.ranking import global_position, quantile_group


def test_global_position_and_quintiles(spark):
    rnd = random.Random(3)
    data = [(i, rnd.randint(0, 20)) for i in range(997)]
    df = spark.createDataFrame(data, "id long, v long").repartition(7)
    ranked = global_position(df, [F.col("v").desc(), F.col("id").asc()])
    got = ranked.withColumn("g", quantile_group(F.col("_pos"), F.lit(len(data)))).toPandas().sort_values("_pos")
    want = pd.DataFrame(data, columns=["id", "v"]).sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    assert got["id"].tolist() == want["id"].tolist()
    assert got["_pos"].tolist() == list(range(len(data)))
    sizes = got.groupby("g").size().tolist()
    assert sizes == [200, 200, 199, 199, 199]
