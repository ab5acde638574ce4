"""A star schema of all sales: one fact table and its dimensions, kept as catalog tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.calendar import iso_weekday, utc_date
from saleslake.operators.prices import price_periods, with_price_period
from saleslake.sources import catalog

UNKNOWN = -1
FACT_COLUMNS = ("fonte", "evento_id", "cliente_id", "produto_id", "loja", "categoria", "quantidade", "valor_total", "preco_lista", "dt")


def _write(spark: SparkSession, name: str, rows: DataFrame, partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """Replace the content of a table, which is created if it is missing."""
    catalog.table_create(spark, name, rows.schema, if_not_exists=True, partition_cols=partition_cols)
    rows = rows.hint("rebalance", *partition_cols) if partition_cols else rows
    rows.write.mode("overwrite").insertInto(name)
    return spark.table(name)


def _with_strays(known: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """``known`` with a row, else null, for every id in the fact table that it lacks, the unknown one included."""
    used = fact.select(key).distinct().union(fact.sparkSession.range(1).select(F.lit(UNKNOWN).cast("long")))
    return known.unionByName(used.distinct().join(known, key, "left_anti"), allowMissingColumns=True)


def sales_facts(queue_sales: DataFrame, store_sales: DataFrame, history: DataFrame) -> DataFrame:
    """A row for each sale of either source, with -1 for unknown ids and the list price at the time of the sale.

    ``store_sales`` has a column ``loja``.
    """
    columns = ["evento_id", "cliente_id", "produto_id", "categoria", "quantidade", "valor_total", "data_venda"]
    online = queue_sales.select(F.lit("fila").alias("fonte"), *columns, F.lit(None).cast("long").alias("loja"))
    sales = online.unionByName(store_sales.select(F.lit("loja").alias("fonte"), *columns, "loja"))
    priced = with_price_period(sales, price_periods(history)).withColumn("dt", utc_date("data_venda")).withColumn("preco_lista", F.col("periodo.preco_lista"))
    known: dict[str, Column] = {key: F.coalesce(key, F.lit(UNKNOWN).cast("long")) for key in ("cliente_id", "produto_id", "loja")}
    return priced.withColumns(known).select(*FACT_COLUMNS)


def build_star_schema(spark: SparkSession, namespace: str, facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Write the facts, by day, and the customer, product, store and date dimensions; returns the fact table.

    Each run replaces all rows, so running again on the same input changes nothing.
    Every key of the fact table is checked to have exactly one row in its dimension.
    """
    fact = _write(spark, f"{namespace}.fato_vendas", facts, ("dt",))
    stores = fact.where(F.col("loja") != UNKNOWN).select("loja").distinct()
    span = fact.agg(F.min("dt").alias("de"), F.max("dt").alias("ate")).where("de IS NOT NULL")
    dates = span.select(F.explode(F.sequence("de", "ate", F.expr("INTERVAL 1 DAY"))).alias("dt"))
    dates = dates.select("dt", F.year("dt").alias("ano"), F.month("dt").alias("mes"), F.day("dt").alias("dia"), iso_weekday("dt").alias("dia_semana"))
    dimensions = {
        "cliente_id": ("consumidor", _with_strays(customers, fact, "cliente_id")),
        "produto_id": ("produto", _with_strays(products, fact, "produto_id")),
        "loja": ("loja", _with_strays(stores, fact, "loja")),
        "dt": ("data", dates),
    }
    for key, (name, rows) in dimensions.items():
        table = _write(spark, f"{namespace}.dim_{name}", rows)
        found = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        if not fact.select(key).distinct().join(found.where("n = 1"), key, "left_anti").isEmpty():
            raise RuntimeError(f"a {key} of {namespace}.fato_vendas has no single row in dim_{name}")
    return fact
