"""Approximate and sampled summaries with fixed memory per group.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
are built per task and merged in the shuffle, so a group's memory does not
grow with its rows.  Sampling hashes the event id with the seed, so the same
seed keeps the same events however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.calendar import utc_date

_SAMPLE_SCALE = 1 << 40


def approx_distinct_customers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact events and approximate distinct buyers per UTC day and category."""
    grouped = (
        events.where(F.col("cliente_id").isNotNull())
        .groupBy(utc_date("data_venda").alias("dt"), "categoria")
        .agg(F.count(F.lit(1)).alias("eventos"), F.approx_count_distinct("cliente_id", rsd).alias("_est"))
    )
    bounded = F.greatest(F.lit(1), F.least(F.col("_est"), F.col("eventos")))
    return grouped.select("dt", "categoria", "eventos", bounded.cast("bigint").alias("clientes_aprox"))


def approx_revenue_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact events and approximate median, 90th and 99th percentile of the sale amount."""
    q = F.percentile_approx(F.col("valor_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        events.groupBy("categoria")
        .agg(F.count(F.lit(1)).alias("eventos"), q.alias("_q"))
        .select("categoria", "eventos", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def stratified_sample(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each event kept independently with probability ``fraction``, weighted 1/fraction.

    The keep decision hashes (seed, evento_id), so it is the same on every run
    and every partitioning; each category (null included) is sampled at the
    same rate, which makes the sample stratified by category.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("evento_id")), F.lit(_SAMPLE_SCALE))
    keep = h < F.lit(int(fraction * _SAMPLE_SCALE))
    return events.where(keep).select("evento_id", "categoria", "valor_total", F.lit(1.0 / fraction).alias("peso"))
