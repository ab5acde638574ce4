"""Customer segmentation, demand forecasting, repeat-purchase propensity and anomaly scores.

Features are computed with DataFrame aggregations (one row per customer,
category-day or product) and models are fitted with Spark ML, so training
data never leaves the executors.  Only model parameters (a few centroids or
coefficients) live on the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.calendar import local_hour, utc_date
from saleslake.operators.customers import customer_rfm_base, identified
from saleslake.operators.enrich import left_lookup
from saleslake.session import materialize, write_shared

FEATURES = ["f_recencia", "f_frequencia", "f_monetario"]


def standardized_rfm(events: DataFrame) -> DataFrame:
    """Per customer: recencia, ln(1+frequencia), ln(1+monetario), each scaled to mean 0 and population sd 1."""
    base = customer_rfm_base(events).select(
        "cliente_id",
        "recencia",
        "frequencia",
        "monetario",
        F.col("recencia").cast("double").alias("_r"),
        F.log1p(F.col("frequencia").cast("double")).alias("_f"),
        F.log1p(F.col("monetario").cast("double")).alias("_m"),
    )
    # Six numbers (mean and sd of each feature) reach the driver and return as literals.
    stats = base.agg(
        *[F.avg(c).alias(f"{c}_mu") for c in ("_r", "_f", "_m")],
        *[F.stddev_pop(c).alias(f"{c}_sd") for c in ("_r", "_f", "_m")],
    ).first()
    scaled = base
    for src, out in zip(("_r", "_f", "_m"), FEATURES):
        mu, sd = stats[f"{src}_mu"], stats[f"{src}_sd"]
        value = (F.col(src) - F.lit(mu)) / F.lit(sd) if sd else F.lit(0.0)
        scaled = scaled.withColumn(out, value.cast("double"))
    return scaled.select("cliente_id", "recencia", "frequencia", "monetario", *FEATURES)


def _nearest(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Assign each point to its nearest centroid; the k centroids are literals in the expression."""
    dists = [
        sum((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(FEATURES)) for c in centroids
    ]
    arr = F.array(*dists)
    return points.withColumn("grupo", (F.array_position(arr, F.array_min(arr)) - 1).cast("int"))


def kmeans_segments(events: DataFrame, k: int = 4, seed: int = 7, max_rounds: int = 1000) -> DataFrame:
    """k-means on standardized recency, log frequency and log spend of identified customers.

    Spark ML fits the model; then Lloyd rounds (centroids as members' means,
    nearest-centroid reassignment, a map-only pass with the k centroids as
    literals) run until no customer changes group, so the result is a fixed
    point: each customer's own centroid, the mean of its members, is the
    nearest one.
    """
    points = materialize(standardized_rfm(events))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9, featuresCol="features", predictionCol="grupo").fit(assembled)
    labelled = model.transform(assembled).drop("features").withColumn("grupo", F.col("grupo").cast("int")).checkpoint()
    for _ in range(max_rounds):
        # k rows of means: the only data that reaches the driver.
        means = {r["grupo"]: [r[f] for f in FEATURES] for r in labelled.groupBy("grupo").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()}
        centroids = [means[g] for g in sorted(means)]
        labels = sorted(means)
        moved = _nearest(labelled.withColumnRenamed("grupo", "_old"), centroids)
        moved = moved.withColumn("grupo", F.element_at(F.array(*[F.lit(g) for g in labels]), F.col("grupo") + 1))
        if moved.where(F.col("grupo") != F.col("_old")).limit(1).count() == 0:
            break
        labelled = moved.drop("_old").checkpoint()
    else:
        raise RuntimeError(f"customers still change groups after {max_rounds} rounds; raise max_rounds")
    return labelled.select("cliente_id", F.col("recencia").cast("int"), "frequencia", "monetario", "grupo")


def daily_actuals(events: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Exact daily revenue per non-null category for every day in [first_day, last_day], 0 when none."""
    # One row per category and day, written once and read twice below.
    sums = materialize(
        events.where(F.col("categoria").isNotNull())
        .groupBy("categoria", utc_date("data_venda").alias("dt"))
        .agg(F.sum("valor_total").cast("double").alias("real"))
    )
    # Every (category, day) of the period: each category row expands to the calendar.
    grid = sums.select("categoria").distinct().select(
        "categoria", F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("dt")
    )
    return grid.join(sums, ["categoria", "dt"], "left").withColumn("real", F.coalesce("real", F.lit(0.0)))


def revenue_forecast(
    events: DataFrame,
    train_end: str = "2024-03-17",
    horizon_end: str = "2024-03-31",
    history_start: str = "2024-01-01",
) -> DataFrame:
    """Daily revenue forecast per category: the weighted median of its daily revenue in training.

    Absolute error is smallest at the median, and the median ignores one-off
    peaks such as flash sales; days weigh more the later they are, which follows
    changes in level.
    Categories are those seen in training.
    """
    train = daily_actuals(events.where(utc_date("data_venda") <= F.lit(train_end).cast("date")), history_start, train_end)
    age = F.date_diff("dt", F.lit(history_start).cast("date")) + 1
    level = train.groupBy("categoria").agg(F.percentile("real", 0.5, age * age).alias("previsto"))
    start = (_dt.date.fromisoformat(train_end) + _dt.timedelta(days=1)).isoformat()
    return level.select(
        "categoria",
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(horizon_end).cast("date"))).alias("dt"),
        F.greatest(F.coalesce("previsto", F.lit(0.0)), F.lit(0.0)).alias("previsto"),
    )


def propensity_features(events: DataFrame, customers: DataFrame, cutoff: str) -> DataFrame:
    """Behaviour before ``cutoff`` per identified customer, with the label: bought again from ``cutoff`` on."""
    cut = F.lit(f"{cutoff}T00:00:00Z").cast("timestamp")  # midnight UTC, whatever the session zone
    known = identified(events)
    before = F.col("data_venda") < cut

    def pre(c):
        return F.when(before, c)

    feats = known.groupBy("cliente_id").agg(
        (F.unix_seconds(cut) - F.unix_seconds(F.max(pre(F.col("data_venda"))))).alias("seg_desde_ultima"),
        (F.unix_seconds(cut) - F.unix_seconds(F.min(pre(F.col("data_venda"))))).alias("seg_desde_primeira"),
        F.count(pre(F.lit(1))).alias("compras"),
        F.countDistinct(pre(utc_date("data_venda"))).alias("dias"),
        F.sum(pre(F.col("valor_total"))).cast("double").alias("gasto"),
        F.count(F.when(before & (F.col("data_venda") >= cut - F.expr("INTERVAL 14 DAYS")), 1)).alias("compras_14d"),
        F.count(F.when(before & (F.col("data_venda") >= cut - F.expr("INTERVAL 28 DAYS")), 1)).alias("compras_28d"),
        F.max(F.when(~before, 1.0).otherwise(0.0)).alias("label"),
    ).where(F.col("compras") > 0)
    profile = customers.select(
        "cliente_id",
        F.coalesce((F.unix_seconds(cut) - F.unix_seconds("criado_em")) / 86400.0, F.lit(0.0)).alias("dias_cadastro"),
        F.col("segmento"),
    )
    joined = left_lookup(feats, profile, "cliente_id")
    return joined.select(
        "cliente_id",
        F.col("label"),
        F.log1p(F.col("seg_desde_ultima") / 86400.0).alias("x_recencia"),
        F.log1p(F.col("seg_desde_primeira") / 86400.0).alias("x_antiguidade"),
        F.log1p("compras").alias("x_compras"),
        F.log1p("dias").alias("x_dias"),
        F.log1p(F.greatest(F.col("gasto"), F.lit(0.0))).alias("x_gasto"),
        F.log1p("compras_14d").alias("x_14d"),
        F.log1p("compras_28d").alias("x_28d"),
        F.log1p(F.greatest(F.col("dias_cadastro"), F.lit(0.0))).alias("x_cadastro"),
        (F.col("segmento") == "atacado").cast("double").alias("x_atacado"),
        (F.col("segmento") == "corporativo").cast("double").alias("x_corporativo"),
    ).na.fill(0.0)


def repeat_buyer_propensity(events: DataFrame, customers: DataFrame, cutoff: str = "2024-03-18") -> DataFrame:
    """Probability that an identified customer buys again from ``cutoff`` on.

    A logistic regression on standardized behaviour features is trained on
    customers with an even id and scores those with an odd id.
    """
    # One row per customer, written once: the scaler, the model and the scoring all read it.
    data = materialize(propensity_features(events, customers, cutoff))
    cols = [c for c in data.columns if c.startswith("x_")]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(data)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(
        assembled.where(F.col("cliente_id") % 2 == 0)
    )
    scaled = scaler.transform(assembled)
    train = scaled.where(F.col("cliente_id") % 2 == 0)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100).fit(train)
    scored = model.transform(scaled.where(F.col("cliente_id") % 2 == 1))
    return scored.select("cliente_id", vector_to_array("probability")[1].alias("probabilidade"))


def anomaly_scores(events: DataFrame, products: DataFrame, offset_minutes: int = -180) -> DataFrame:
    """How unusual each sale is for its product (unit price, quantity) and its customer (hour of day).

    * ``z_preco``: robust z-score of the log unit price against the product's
      median and interquartile range (approximate quantiles, merged per task).
    * ``z_quantidade``: z-score of the quantity against the product's mean and sd.
    * ``desvio_lista``: |unit price / list price - 1| when the product has a list price.
    * ``raridade_horario``: -ln of the share of the customer's purchases in that
      local hour (all buyers together when the customer is unknown).
    ``score`` adds the magnitudes; higher is more unusual.
    """
    qty = F.col("quantidade")
    base = write_shared(events.withColumn(
        "_lp", F.when(qty > 0, F.log(F.col("valor_total").cast("double") / qty))
    ).withColumn("_h", local_hour("data_venda", offset_minutes)), "vendas")
    per_product = base.groupBy("produto_id").agg(
        F.percentile_approx("_lp", [0.25, 0.5, 0.75], 1000).alias("_q"),
        F.avg(qty.cast("double")).alias("_qm"),
        F.stddev_pop(qty.cast("double")).alias("_qs"),
    )
    per_hour = base.groupBy("cliente_id", "_h").agg(F.count(F.lit(1)).alias("_nh"))
    # Customer totals from the (customer, hour) counts: at most 24 rows per customer.
    hour_share = per_hour.withColumn("_nc", F.sum("_nh").over(Window.partitionBy("cliente_id")))
    # One row for each hour of the day.
    everyone = per_hour.groupBy("_h").agg(F.sum("_nh").alias("_na"))
    everyone = everyone.withColumn("_todos", F.col("_na") / F.sum("_na").over(Window.partitionBy(F.lit(0)))).drop("_na")
    prices = products.select("produto_id", F.col("preco_lista").cast("double").alias("_lista"))
    scored = (
        base.join(per_product, "produto_id", "left")
        .join(hour_share, ["cliente_id", "_h"], "left")
        .join(prices, "produto_id", "left")
        .join(F.broadcast(everyone), "_h", "left")
    )
    iqr = (F.col("_q")[2] - F.col("_q")[0]) / F.lit(1.349)
    z_price = F.coalesce(F.abs(F.col("_lp") - F.col("_q")[1]) / F.greatest(iqr, F.lit(0.01)), F.lit(0.0))
    z_qty = F.coalesce(F.abs(qty - F.col("_qm")) / F.greatest(F.col("_qs"), F.lit(0.5)), F.lit(0.0))
    unit = F.col("valor_total").cast("double") / qty
    list_dev = F.when((qty > 0) & (F.col("_lista") > 0), F.abs(unit / F.col("_lista") - F.lit(1.0)))
    rarity = -F.log(F.coalesce(F.col("_nh") / F.col("_nc"), "_todos"))
    return scored.select(
        "evento_id",
        "produto_id",
        "cliente_id",
        z_price.alias("z_preco"),
        z_qty.alias("z_quantidade"),
        list_dev.alias("desvio_lista"),
        rarity.alias("raridade_horario"),
    ).withColumn(
        "score", F.col("z_preco") + F.col("z_quantidade") + F.coalesce("desvio_lista", F.lit(0.0)) + F.col("raridade_horario") / 3
    )
