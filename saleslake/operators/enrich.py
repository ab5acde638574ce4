"""Joins of sales with the customer and product tables of the sales database.

The lookup tables grow with the business, so none is broadcast blindly.  A
plain equi-join lets Spark broadcast a lookup only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold``; beyond that it sort-merge
joins, and adaptive execution splits a skewed key (the anonymous buyer, a
best-selling product) across several tasks.  Where a report only needs totals,
sales are aggregated to one row per key before the join, so a hot key arrives
as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.calendar import month_start, utc_date
from saleslake.functions.numbers import MONEY
from saleslake.functions.text import strip_ws
from saleslake.sources.queue import EVENT_COLUMNS



def left_lookup(fact: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, with rows whose key is null kept apart.

    Null keys match nothing, but a shuffle would still send all of them to one
    task; here they skip the join and get null lookup columns.
    """
    extra = [f for f in lookup.schema.fields if f.name != key]
    matched = fact.where(F.col(key).isNotNull()).join(lookup, key, "left")
    unmatched = fact.where(F.col(key).isNull()).select(
        *fact.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra]
    )
    return matched.unionByName(unmatched)


def integrate(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales with segmento and uf of the customer and nome_produto, preco_lista of the product.

    Left joins: a sale whose key is null or unmatched keeps nulls.  Lookup
    keys are unique, so no sale repeats.
    """
    cust = customers.select("cliente_id", "segmento", "uf")
    prod = products.select("produto_id", F.col("nome").alias("nome_produto"), "preco_lista")
    with_customer = left_lookup(sales, cust, "cliente_id")
    return left_lookup(with_customer, prod, "produto_id").select(
        *EVENT_COLUMNS, "segmento", "uf", "nome_produto", "preco_lista"
    )


def state_sales_summary(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly events, revenue and buyers per customer state (trimmed, upper-case)."""
    per_customer = (
        events.withColumn("mes", month_start(utc_date("data_venda")))
        .groupBy("mes", "cliente_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("valor_total").alias("_rev"))
    )
    uf = customers.select("cliente_id", F.upper(strip_ws(F.col("uf"))).alias("uf"))
    return (
        per_customer.join(uf, "cliente_id", "left")
        .groupBy("mes", "uf")
        .agg(
            F.sum("_n").cast("bigint").alias("eventos"),
            F.sum("_rev").cast(MONEY).alias("faturamento"),
            F.count("cliente_id").alias("clientes"),
        )
    )


def segment_category_matrix(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Events, revenue, items and average ticket per customer segment and category."""
    per_customer = events.groupBy("cliente_id", "categoria").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("valor_total").alias("_rev"), F.sum("quantidade").alias("_items")
    )
    seg = customers.select("cliente_id", "segmento")
    return (
        per_customer.join(seg, "cliente_id", "left")
        .groupBy("segmento", "categoria")
        .agg(
            F.sum("_n").cast("bigint").alias("eventos"),
            F.sum("_rev").cast(MONEY).alias("faturamento"),
            F.sum("_items").cast("bigint").alias("itens"),
        )
        .withColumn("ticket_medio", F.col("faturamento").cast("double") / F.col("eventos"))
    )


def orphan_reference_report(sales_by_source: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per source and day: sales with null or unknown customer and product keys."""
    keys = (
        sales_by_source.withColumn("dt", utc_date("data_venda"))
        .groupBy("fonte", "dt", "cliente_id", "produto_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    known_c = customers.select("cliente_id", F.lit(True).alias("_c"))
    known_p = products.select("produto_id", F.lit(True).alias("_p"))
    flagged = keys.join(known_c, "cliente_id", "left").join(known_p, "produto_id", "left")
    n = F.col("_n")
    return flagged.groupBy("fonte", "dt").agg(
        F.sum(n).cast("bigint").alias("vendas"),
        F.sum(F.when(F.col("cliente_id").isNull(), n).otherwise(0)).cast("bigint").alias("cliente_nulo"),
        F.sum(F.when(F.col("cliente_id").isNotNull() & F.col("_c").isNull(), n).otherwise(0)).cast("bigint").alias("sem_cliente"),
        F.sum(F.when(F.col("produto_id").isNull(), n).otherwise(0)).cast("bigint").alias("produto_nulo"),
        F.sum(F.when(F.col("produto_id").isNotNull() & F.col("_p").isNull(), n).otherwise(0)).cast("bigint").alias("sem_produto"),
    )
