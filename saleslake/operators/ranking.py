"""Global positions and quantile groups without funnelling rows through one task.

A window without ``partitionBy`` (``row_number().over(Window.orderBy(..))``,
``ntile``) moves every row into a single task.  Here the rows are range
partitioned and sorted by Spark, each row gets its position inside its sorted
partition, and a table with one row per partition (bounded by the partition
count, so safe to broadcast) turns that into a global position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.session import shared_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def global_position(df: DataFrame, order: list[Column], name: str = "_pos") -> DataFrame:
    """Adds the 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (break ties with a unique key).  The sorted
    and numbered rows are checkpointed to the shared checkpoint folder, so the
    numbering is computed once and survives a lost executor.
    """
    shared_root(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_mid", _ROW_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    low = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + low)
        .drop("_mid", "_part", "_offset")
    )


def quantile_group(position: Column, total: Column, groups: int = 5) -> Column:
    """Group 1..groups of a 0-based position among ``total`` rows.

    Consecutive groups whose sizes are floor(total/groups) or one more, the
    larger groups first (the same split as SQL ``ntile``).
    """
    q = F.floor(total / F.lit(groups))
    r = total - q * F.lit(groups)
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1)) + 1).otherwise(
        r + F.floor((position - big) / q) + 1
    ).cast("int")
