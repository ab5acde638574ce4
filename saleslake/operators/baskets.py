"""Products that the same customers buy on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.calendar import utc_date
from saleslake.operators.customers import identified
from saleslake.session import write_shared

#: A basket with more products is split into blocks of about this many.
BLOCK_PRODUCTS = 64


def bought_together(sales: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products that share a basket, with the baskets of both and of each, and the lift.

    A basket is what one identified customer bought on one UTC day.  Large baskets
    are cut into blocks by a hash of the product, and each pair of blocks is a row
    of its own: neither a basket nor its pairs ever have to fit in one task.  Pairs are
    summed within tasks before they are shuffled.
    """
    bought = identified(sales).where("produto_id IS NOT NULL").select("cliente_id", utc_date("data_venda").alias("dt"), "produto_id")
    items = write_shared(bought.distinct(), "cestas")
    baskets = items.groupBy("cliente_id", "dt").agg(F.ceil(F.count(F.lit(1)) / block_products).cast("int").alias("blocos"))
    products = write_shared(items.groupBy("produto_id").agg(F.count(F.lit(1)).alias("n")), "cestas-por-produto")
    total = baskets.count()

    block = F.pmod(F.xxhash64("produto_id"), F.col("blocos")).cast("int")
    placed = items.join(baskets, ["cliente_id", "dt"]).withColumn("bloco", block)
    # Each product goes to the pairs of its block with every block of the basket, its own too.
    met = placed.withColumn("outro", F.explode(F.sequence(F.lit(0), F.col("blocos") - 1)))
    met = met.groupBy("cliente_id", "dt", F.least("bloco", "outro").alias("um"), F.greatest("bloco", "outro").alias("dois")).agg(
        F.collect_list(F.when(F.col("bloco") <= F.col("outro"), F.col("produto_id"))).alias("primeiros"),
        F.collect_list(F.when(F.col("bloco") >= F.col("outro"), F.col("produto_id"))).alias("segundos"),
    )
    pairs = met.withColumn("a", F.explode("primeiros")).withColumn("b", F.explode("segundos"))
    # Within one block both lists are the same, so each pair comes up twice.
    pairs = pairs.where((F.col("um") < F.col("dois")) | (F.col("a") < F.col("b")))
    shared = pairs.groupBy(F.least("a", "b").alias("produto_a"), F.greatest("a", "b").alias("produto_b")).agg(F.count(F.lit(1)).alias("cestas"))
    count_of = lambda side: products.select(F.col("produto_id").alias(f"produto_{side}"), F.col("n").alias(f"cestas_{side}"))
    out = shared.join(count_of("a"), "produto_a").join(count_of("b"), "produto_b")
    lift = F.col("cestas").cast("double") * total / (F.col("cestas_a").cast("double") * F.col("cestas_b"))
    return out.select("produto_a", "produto_b", "cestas", "cestas_a", "cestas_b", lift.alias("lift"))
