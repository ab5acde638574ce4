"""Product reports: best sellers, lifetime summaries, price checks and catalogue cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.calendar import month_start, utc_date, week_start
from saleslake.functions.numbers import MONEY
from saleslake.functions.text import canonical_category, collapse_ws
from saleslake.operators.daily import revenue
from saleslake.session import materialize


def top_products_per_category(events: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the most revenue in each category, with their catalogue name.

    The per-(category, product) totals are aggregated partially before the
    shuffle; the rank filter lets Spark keep only k rows per category and task
    before the final window.
    """
    totals = (
        events.where(F.col("categoria").isNotNull() & F.col("produto_id").isNotNull())
        .groupBy("categoria", "produto_id")
        .agg(revenue().alias("faturamento"), F.sum("quantidade").cast("bigint").alias("itens"))
    )
    w = Window.partitionBy("categoria").orderBy(F.col("faturamento").desc(), F.col("produto_id").asc())
    top = totals.withColumn("posicao", F.row_number().over(w).cast("int")).where(F.col("posicao") <= k)
    names = products.select("produto_id", "nome")
    return top.join(names, "produto_id", "left").select(
        "categoria", "posicao", "produto_id", "nome", "faturamento", "itens"
    )


def product_sales_summary(events: DataFrame, products: DataFrame) -> DataFrame:
    """Lifetime sales per product sold, with catalogue name and category as stored."""
    totals = (
        events.where(F.col("produto_id").isNotNull())
        .groupBy("produto_id")
        .agg(
            F.count(F.lit(1)).alias("eventos"),
            F.sum("quantidade").cast("bigint").alias("itens"),
            revenue().alias("faturamento"),
            F.min("data_venda").alias("primeira_venda"),
            F.max("data_venda").alias("ultima_venda"),
        )
    )
    catalogue = products.select("produto_id", "nome", F.col("categoria").alias("categoria_cadastro"))
    return totals.join(catalogue, "produto_id", "left").select(
        "produto_id", "nome", "categoria_cadastro", "eventos", "itens", "faturamento", "primeira_venda", "ultima_venda"
    )


def price_deviation_report(events: DataFrame, products: DataFrame, limite: float = 0.5) -> DataFrame:
    """Sales whose amount departs from quantity x list price by more than ``limite``.

    The test |amount - q*p| > limite * q*p runs in exact decimals; the
    deviation itself is returned as a double.
    """
    prices = products.where(F.col("preco_lista").isNotNull() & (F.col("preco_lista") > 0)).select(
        "produto_id", "preco_lista"
    )
    cand = events.where(F.col("quantidade") > 0).join(prices, "produto_id")
    expected = F.col("quantidade").cast("decimal(10,0)") * F.col("preco_lista")
    limit = F.lit(str(limite)).cast("decimal(20,10)")
    off = F.abs(F.col("valor_total") - expected) > limit * expected
    return cand.where(off).select(
        "evento_id",
        "produto_id",
        "quantidade",
        "valor_total",
        "preco_lista",
        (F.col("valor_total").cast("double") / expected.cast("double") - F.lit(1.0)).alias("desvio"),
    )


def heavy_hitter_products(events: DataFrame, limite: float = 0.01) -> DataFrame:
    """Products holding at least ``limite`` of a month's sales events.

    Counts per (month, product) are exact and aggregated partially in each
    task; month totals are summed from those counts.
    """
    # Written once (months x products rows): both the month totals and the filter read it.
    counts = materialize(
        events.where(F.col("produto_id").isNotNull())
        .groupBy(month_start(utc_date("data_venda")).alias("mes"), "produto_id")
        .agg(F.count(F.lit(1)).alias("eventos_aprox"))
    )
    # One row per month: a size bounded by the calendar, safe to broadcast.
    months = counts.groupBy("mes").agg(F.sum("eventos_aprox").alias("_month"))
    return (
        counts.join(F.broadcast(months), "mes")
        .where(F.col("eventos_aprox") >= F.lit(limite) * F.col("_month"))
        .select("mes", "produto_id", "eventos_aprox")
    )


def product_catalog_clean(products: DataFrame) -> DataFrame:
    """Standardised names and canonical categories, with a flag for missing list prices."""
    return products.select(
        "produto_id",
        collapse_ws(F.col("nome")).alias("nome"),
        canonical_category(F.col("categoria")).alias("categoria"),
        F.col("preco_lista").cast(MONEY).alias("preco_lista"),
        "ativo",
        F.col("preco_lista").isNull().alias("sem_preco"),
    )


def category_price_index(events: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and week (Monday start): paid unit price against the products' list prices.

    Sales with a positive quantity count.  ``preco_medio_pago`` is revenue
    over units; ``indice_preco`` compares, over sales of products with a list
    price, what was paid with what the list prices say (1.0 = at list price).
    Sales are reduced to one row per (category, week, product) before the
    product join.
    """
    per_product = (
        events.where(F.col("quantidade") > 0)
        .groupBy("categoria", week_start(utc_date("data_venda")).alias("semana"), "produto_id")
        .agg(F.sum("valor_total").alias("_rev"), F.sum("quantidade").alias("_units"))
    )
    prices = products.where(F.col("preco_lista") > 0).select("produto_id", "preco_lista")
    priced = per_product.join(prices, "produto_id", "left")
    listed = F.col("preco_lista").isNotNull()
    grouped = priced.groupBy("categoria", "semana").agg(
        F.sum("_units").cast("bigint").alias("itens"),
        F.sum("_rev").cast(MONEY).alias("faturamento"),
        F.sum(F.when(listed, F.col("_rev"))).alias("_rev_listed"),
        F.sum(F.when(listed, F.col("_units") * F.col("preco_lista"))).alias("_list_value"),
    )
    return grouped.select(
        "categoria",
        "semana",
        "itens",
        "faturamento",
        (F.col("faturamento").cast("double") / F.col("itens")).alias("preco_medio_pago"),
        (F.col("_rev_listed").cast("double") / F.col("_list_value").cast("double")).alias("indice_preco"),
    )
