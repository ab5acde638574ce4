"""Customer reports: spend, ranking, retention, sessions, RFM and the customer profile.

The anonymous buyer (``cliente_id`` 1000000000) holds a large share of the
sales.  Reports group by customer with partial aggregation, and sessions are
built per customer and 30-minute bucket first, so no customer's rows ever
have to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.calendar import utc_date, week_start
from saleslake.functions.numbers import MONEY
from saleslake.functions.text import collapse_ws, strip_ws
from saleslake.operators.daily import revenue, with_day
from saleslake.operators.enrich import left_lookup
from saleslake.operators.ranking import global_position, quantile_group
from saleslake.session import materialize
from saleslake.sources.queue import ANONYMOUS_BUYER


def identified(events: DataFrame, drop_anonymous: bool = True) -> DataFrame:
    """Events with a known customer, optionally without the anonymous buyer."""
    known = events.where(F.col("cliente_id").isNotNull())
    return known.where(F.col("cliente_id") != ANONYMOUS_BUYER) if drop_anonymous else known


def customer_daily_spend(events: DataFrame) -> DataFrame:
    """Purchases, spend and items per customer and UTC day."""
    return (
        with_day(identified(events, drop_anonymous=False))
        .groupBy("cliente_id", "dt")
        .agg(
            F.count(F.lit(1)).alias("compras"),
            revenue().alias("gasto"),
            F.sum("quantidade").cast("bigint").alias("itens"),
        )
    )


def top_customers_revenue(events: DataFrame, k: int = 10) -> DataFrame:
    """The k identified customers with the highest spend (ties: smaller id first)."""
    totals = identified(events).groupBy("cliente_id").agg(
        revenue().alias("gasto"), F.count(F.lit(1)).alias("compras")
    )
    order = [F.col("gasto").desc(), F.col("cliente_id").asc()]
    # limit after orderBy plans a per-task top-k; only k rows reach the final step.
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicao"), "cliente_id", "gasto", "compras"
    )


def distinct_customers_daily(events: DataFrame) -> DataFrame:
    """Distinct buyers per day, and how many of them bought for the first time."""
    pairs = with_day(identified(events, drop_anonymous=False)).select("cliente_id", "dt").distinct()
    first = F.min("dt").over(Window.partitionBy("cliente_id"))
    return (
        pairs.withColumn("_novo", (F.col("dt") == first).cast("int"))
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("clientes"), F.sum("_novo").cast("bigint").alias("novos"))
    )


def customer_first_purchase_cohorts(events: DataFrame) -> DataFrame:
    """Weekly retention: cohort week of first purchase by weeks since, with cohort size."""
    weeks = identified(events, drop_anonymous=False).select(
        "cliente_id", week_start(utc_date("data_venda")).alias("semana_inicio")
    ).distinct()
    coorte = F.min("semana_inicio").over(Window.partitionBy("cliente_id"))
    active = (
        weeks.withColumn("coorte", coorte)
        .withColumn("semana", (F.datediff("semana_inicio", "coorte") / 7).cast("int"))
        .groupBy("coorte", "semana")
        .agg(F.count(F.lit(1)).alias("ativos"))
    )
    size = F.max(F.when(F.col("semana") == 0, F.col("ativos"))).over(Window.partitionBy("coorte"))
    return active.withColumn("tamanho", size)


def repeat_purchase_rate(events: DataFrame) -> DataFrame:
    """Share of each category's identified buyers who bought it on two or more days."""
    days = (
        with_day(identified(events).where(F.col("categoria").isNotNull()))
        .groupBy("categoria", "cliente_id")
        .agg(F.countDistinct("dt").alias("_dias"))
    )
    return (
        days.groupBy("categoria")
        .agg(
            F.count(F.lit(1)).alias("clientes"),
            F.count(F.when(F.col("_dias") >= 2, 1)).alias("recorrentes"),
        )
        .withColumn("taxa", F.col("recorrentes") / F.col("clientes"))
    )


def customer_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Shopping sessions: runs of a customer's purchases less than ``gap`` apart.

    Two purchases in the same ``gap``-long time bucket are less than ``gap``
    apart, so each (customer, bucket) is part of one session and can be
    aggregated with partial aggregation.  Sessions are then stitched across
    buckets with a window over bucket summaries: per customer at most one row
    per bucket, a number bounded by time span, not by how much a customer buys.
    """
    gap_us = gap_minutes * 60_000_000
    us = F.unix_micros("data_venda")
    buckets = (
        identified(events, drop_anonymous=False)
        .groupBy("cliente_id", F.floor(us / F.lit(gap_us)).alias("_bucket"))
        .agg(
            F.min("data_venda").alias("_first"),
            F.max("data_venda").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
            F.sum("valor_total").alias("_spend"),
        )
    )
    w = Window.partitionBy("cliente_id").orderBy("_bucket")
    prev_last = F.lag("_last").over(w)
    starts = (F.unix_micros("_first") - F.unix_micros(prev_last) >= gap_us) | prev_last.isNull()
    session = F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        buckets.withColumn("_session", session)
        .groupBy("cliente_id", "_session")
        .agg(
            F.min("_first").alias("inicio"),
            F.max("_last").alias("_end"),
            F.sum("_n").alias("eventos"),
            F.sum("_spend").cast(MONEY).alias("gasto"),
        )
        .select(
            "cliente_id",
            "inicio",
            (F.col("_end") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("fim"),
            F.col("eventos").cast("bigint").alias("eventos"),
            "gasto",
        )
    )


def customer_rfm_base(events: DataFrame) -> DataFrame:
    """Per identified customer: recencia (days), frequencia (events), monetario (spend).

    Recency counts days to the latest purchase date of all identified
    customers.  The per-customer totals are written once (one row per
    customer) and the latest date is read from them, so the events are read
    a single time.
    """
    known = identified(events).withColumn("dt", utc_date("data_venda"))
    per_customer = materialize(
        known.groupBy("cliente_id").agg(
            F.max("dt").alias("_last"), F.count(F.lit(1)).alias("frequencia"), revenue().alias("monetario")
        )
    )
    latest = per_customer.agg(F.max("_last")).first()[0]  # one date reaches the driver
    return per_customer.select(
        "cliente_id",
        F.datediff(F.lit(latest), "_last").cast("int").alias("recencia"),
        "frequencia",
        "monetario",
    )


def rfm_segments(events: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 by quintiles of the customers."""
    base = customer_rfm_base(events)
    n = base.count()
    total = F.lit(n)
    scored = global_position(base, [F.col("recencia").desc(), F.col("cliente_id").asc()], "_pr")
    scored = global_position(scored, [F.col("frequencia").asc(), F.col("cliente_id").asc()], "_pf")
    scored = global_position(scored, [F.col("monetario").asc(), F.col("cliente_id").asc()], "_pm")
    return scored.select(
        "cliente_id",
        "recencia",
        "frequencia",
        "monetario",
        quantile_group(F.col("_pr"), total).alias("r"),
        quantile_group(F.col("_pf"), total).alias("f"),
        quantile_group(F.col("_pm"), total).alias("m"),
    ).withColumn("rfm", F.concat(F.col("r").cast("string"), F.col("f").cast("string"), F.col("m").cast("string")))


def customer_profile_clean(customers: DataFrame) -> DataFrame:
    """Standardised names, e-mails and state codes, with a flag for shared e-mails.

    The shared-e-mail flag counts customers per cleaned address.
    """
    email = F.lower(strip_ws(F.col("email")))
    cleaned = customers.select(
        "cliente_id",
        collapse_ws(F.col("nome")).alias("nome"),
        email.alias("email"),
        F.upper(strip_ws(F.col("uf"))).alias("uf"),
        "segmento",
    )
    # Customers per address by aggregation (partial per task), joined back: an
    # address shared by a huge number of customers never sits in one task.
    holders = cleaned.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("_holders"))
    return left_lookup(cleaned, holders, "email").select(
        "cliente_id",
        "nome",
        "email",
        "uf",
        "segmento",
        F.when(F.col("email").isNotNull(), F.col("_holders") > 1).alias("email_compartilhado"),
    )


def churn_candidates(events: DataFrame, factor: float = 3.0) -> DataFrame:
    """Identified customers with two or more purchases whose silence exceeds ``factor`` times their mean gap.

    The mean gap between purchases is (last - first) / (purchases - 1), so it
    needs no ordering of a customer's purchases: three aggregates per
    customer.  Silence is measured up to the latest sale of all identified
    customers, read from the written per-customer totals.
    """
    per_customer = materialize(
        identified(events)
        .groupBy("cliente_id")
        .agg(
            F.count(F.lit(1)).alias("compras"),
            F.min("data_venda").alias("primeira_compra"),
            F.max("data_venda").alias("ultima_compra"),
        )
    )
    latest = per_customer.agg(F.max("ultima_compra")).first()[0]  # one instant reaches the driver
    day = F.lit(86400.0)
    gap = (F.unix_micros("ultima_compra") - F.unix_micros("primeira_compra")) / F.lit(1e6) / (F.col("compras") - 1) / day
    silence = (F.unix_micros(F.lit(latest)) - F.unix_micros("ultima_compra")) / F.lit(1e6) / day
    return (
        per_customer.where(F.col("compras") >= 2)
        .select("cliente_id", "compras", "ultima_compra", gap.alias("intervalo_medio_dias"), silence.alias("dias_sem_compra"))
        .where((F.col("intervalo_medio_dias") > 0) & (F.col("dias_sem_compra") > F.lit(factor) * F.col("intervalo_medio_dias")))
    )
