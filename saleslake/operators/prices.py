"""Price history of products, and the prices paid while each list price held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.numbers import MONEY
from saleslake.operators.enrich import left_lookup


def price_periods(history: DataFrame) -> DataFrame:
    """Per product, each change of list price with the time it held; later corrections replace a record."""
    kept = history.groupBy("produto_id", "valido_desde").agg(F.max_by("preco_lista", "registro_id").alias("preco_lista"))
    by_time = Window.partitionBy("produto_id").orderBy("valido_desde")
    first = F.row_number().over(by_time) == 1
    changed = kept.withColumn("muda", first | ~F.col("preco_lista").eqNullSafe(F.lag("preco_lista").over(by_time)))
    return changed.where("muda").select(
        "produto_id", "preco_lista", "valido_desde", F.lead("valido_desde").over(by_time).alias("valido_ate")
    )


def with_price_period(sales: DataFrame, periods: DataFrame, time_col: str = "data_venda") -> DataFrame:
    """``sales`` with ``periodo``: the price period (start, price) of the product at the time of each sale, null if none.

    A product has few price changes, so they travel as one short list to its sales
    and each sale picks its own period; no product's sales have to be sorted.
    """
    lists = periods.groupBy("produto_id").agg(F.array_sort(F.collect_list(F.struct("valido_desde", "preco_lista"))).alias("periodos"))
    begun = F.filter("periodos", lambda period: period["valido_desde"] <= F.col(time_col))
    return left_lookup(sales, lists, "produto_id").withColumn("periodo", F.try_element_at(begun, F.lit(-1))).drop("periodos")


def product_price_history(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Each list price of each product with what buyers paid while it held."""
    periods = price_periods(history)
    sold = with_price_period(sales.where("quantidade > 0 AND produto_id IS NOT NULL"), periods)
    paid = sold.where("periodo IS NOT NULL").groupBy("produto_id", "periodo.valido_desde").agg(
        F.count(F.lit(1)).alias("vendas"), F.sum("quantidade").alias("itens"), F.sum("valor_total").alias("valor_pago")
    )
    out = periods.join(paid, ["produto_id", "valido_desde"], "left")
    price = F.col("valor_pago").cast("double") / F.col("itens")
    return out.select(
        "produto_id", "preco_lista", "valido_desde", "valido_ate",
        F.coalesce("vendas", F.lit(0)).cast("long").alias("vendas"),
        F.coalesce("itens", F.lit(0)).cast("long").alias("itens"),
        F.coalesce("valor_pago", F.lit(0)).cast(MONEY).alias("valor_pago"),
        price.alias("preco_pago"),
        F.when(F.col("preco_lista") != 0, price / F.col("preco_lista").cast("double")).alias("razao"),
    )
