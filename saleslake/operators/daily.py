"""Daily and calendar reports over sales events (one row per event, typed columns).

All reports group on small keys (day, category, channel, hour), so Spark
aggregates partially inside each task before the shuffle: a category or
buyer that holds a third of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.calendar import iso_weekday, local_hour, month_start, utc_date
from saleslake.functions.numbers import MONEY
from saleslake.session import materialize

STORE_OFFSET_MINUTES = -180  # store and shopper local time: UTC-03:00


def with_day(events: DataFrame, name: str = "dt") -> DataFrame:
    """Adds the UTC date of the sale time."""
    return events.withColumn(name, utc_date("data_venda"))


def revenue(col: str = "valor_total") -> F.Column:
    """Exact revenue: sum in decimal, kept as decimal(18,2)."""
    return F.sum(col).cast(MONEY)


def daily_category_sales(events: DataFrame) -> DataFrame:
    """Events, revenue, items and distinct buyers per UTC day and category."""
    return (
        with_day(events)
        .groupBy("dt", "categoria")
        .agg(
            F.count(F.lit(1)).alias("qtd_eventos"),
            revenue().alias("faturamento"),
            F.sum("quantidade").cast("bigint").alias("qtd_itens"),
            F.countDistinct("cliente_id").alias("clientes"),
        )
    )


def daily_category_revenue(events: DataFrame, drop_null_category: bool = False) -> DataFrame:
    base = events.where(F.col("categoria").isNotNull()) if drop_null_category else events
    return with_day(base).groupBy("categoria", "dt").agg(revenue().alias("faturamento"))


def category_revenue_share(events: DataFrame) -> DataFrame:
    """Each category's share of its day's revenue (null when the day's total is 0)."""
    daily = daily_category_revenue(events)
    total = F.sum("faturamento").over(Window.partitionBy("dt"))
    share = F.when(total != 0, F.col("faturamento").cast("double") / total.cast("double"))
    return daily.select("dt", "categoria", "faturamento", share.alias("participacao"))


def day_over_day_growth(events: DataFrame) -> DataFrame:
    """Daily category revenue next to the previous calendar day's; gaps are not filled."""
    daily = daily_category_revenue(events, drop_null_category=True)
    w = Window.partitionBy("categoria").orderBy("dt")
    prev_day = F.lag("dt").over(w)
    prev_rev = F.lag("faturamento").over(w)
    anterior = F.when(prev_day == F.date_sub("dt", 1), prev_rev)
    return (
        daily.withColumn("anterior", anterior.cast(MONEY))
        .withColumn(
            "variacao",
            F.when(
                F.col("anterior").isNotNull() & (F.col("anterior") != 0),
                (F.col("faturamento") - F.col("anterior")).cast("double") / F.col("anterior").cast("double"),
            ),
        )
        .select("categoria", "dt", "faturamento", "anterior", "variacao")
    )


def running_daily_revenue(events: DataFrame) -> DataFrame:
    """Month-to-date revenue per category, day by day."""
    daily = daily_category_revenue(events, drop_null_category=True)
    w = (
        Window.partitionBy("categoria", month_start("dt"))
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("acumulado_mes", F.sum("faturamento").over(w).cast(MONEY))


def hourly_sales_profile(events: DataFrame, offset_minutes: int = STORE_OFFSET_MINUTES) -> DataFrame:
    """Sales by local weekday (1 = Monday) and hour, with the average per calendar day."""
    local_day = utc_date("data_venda", offset_minutes)
    # One row per local date and hour (bounded by the calendar), written once
    # and read by both aggregations below.
    per_day_hour = materialize(
        events.groupBy(local_day.alias("dia"), local_hour("data_venda", offset_minutes).alias("hora")).agg(
            F.count(F.lit(1)).alias("_n"), F.sum("valor_total").alias("_rev")
        )
    ).withColumn("dia_semana", iso_weekday("dia"))
    by_hour = per_day_hour.groupBy("dia_semana", "hora").agg(
        F.sum("_n").alias("qtd_eventos"), F.sum("_rev").cast(MONEY).alias("faturamento")
    )
    # At most seven rows: how many distinct local dates fall on each weekday.
    days = per_day_hour.groupBy("dia_semana").agg(F.countDistinct("dia").alias("_dias"))
    return by_hour.join(F.broadcast(days), "dia_semana").select(
        "dia_semana",
        "hora",
        "qtd_eventos",
        "faturamento",
        (F.col("faturamento").cast("double") / F.col("_dias")).alias("media_por_dia"),
    )


def sale_quantity_histogram(events: DataFrame) -> DataFrame:
    """Events per category and units per sale, with the fraction of the category's events."""
    counts = events.groupBy("categoria", "quantidade").agg(F.count(F.lit(1)).alias("eventos"))
    total = F.sum("eventos").over(Window.partitionBy("categoria"))
    return counts.withColumn("fracao", F.col("eventos") / total)


def channel_sales_mix(events: DataFrame) -> DataFrame:
    """Daily events and revenue per sales channel; channel null for payloads without one."""
    canal = F.lower(F.regexp_replace(F.col("canal"), r"^\s+|\s+$", ""))
    return (
        with_day(events)
        .withColumn("canal", F.when(canal != "", canal))
        .groupBy("dt", "canal")
        .agg(F.count(F.lit(1)).alias("eventos"), revenue().alias("faturamento"))
    )


def coupon_usage_summary(events: DataFrame) -> DataFrame:
    """Events, revenue and average ticket per coupon code and category."""
    cupom = F.upper(F.regexp_replace(F.col("cupom"), r"^\s+|\s+$", ""))
    return (
        events.withColumn("cupom", cupom)
        .where(F.col("cupom").isNotNull() & (F.col("cupom") != ""))
        .groupBy("cupom", "categoria")
        .agg(F.count(F.lit(1)).alias("eventos"), revenue().alias("faturamento"))
        .withColumn("ticket_medio", F.col("faturamento").cast("double") / F.col("eventos"))
    )


def daily_source_sales(sales_by_source: DataFrame) -> DataFrame:
    """Daily events, revenue and items per source plus a 'total' row per day.

    ``sales_by_source`` holds sales events with a ``fonte`` column (never
    null).  A rollup computes both levels in one aggregation and one shuffle;
    its (day, null) rows are the daily totals.
    """
    grouped = (
        with_day(sales_by_source)
        .rollup("dt", "fonte")
        .agg(F.count(F.lit(1)).alias("eventos"), revenue().alias("faturamento"), F.sum("quantidade").alias("_itens"))
        .where(F.col("dt").isNotNull())
    )
    return grouped.select(
        "dt",
        F.coalesce(F.col("fonte"), F.lit("total")).alias("fonte"),
        F.col("eventos").cast("bigint").alias("eventos"),
        F.col("faturamento").cast(MONEY).alias("faturamento"),
        F.coalesce(F.col("_itens"), F.lit(0)).cast("bigint").alias("itens"),
    )


def monthly(events: DataFrame) -> DataFrame:
    return events.withColumn("mes", month_start(utc_date("data_venda")))
