"""Models checked by their laws and held-out accuracy; sketches checked against exact answers."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from saleslake.operators import approx, models
from saleslake.plans import sales
from saleslake.sources import queue


def events(spark, root):
    return queue.sales_events(spark.read.parquet(f"{root}/mensagens_venda.parquet"))


def test_kmeans_is_a_fixed_point(spark, odd):
    ev = events(spark, odd)
    km = models.kmeans_segments(ev).toPandas()
    feats = models.standardized_rfm(ev).toPandas().set_index("cliente_id").loc[km.cliente_id, models.FEATURES].to_numpy()
    groups = km.grupo.to_numpy()
    assert set(groups) == {0, 1, 2, 3}
    centroids = np.array([feats[groups == g].mean(axis=0) for g in range(4)])
    dist = ((feats[:, None, :] - centroids[None, :, :]) ** 2).sum(-1)
    assert (dist[np.arange(len(groups)), groups] <= dist.min(axis=1) + 1e-6).all()
    assert 1000000000 not in set(km.cliente_id)


def test_forecast_beats_flat_mean(spark, sf001):
    ev = events(spark, sf001)
    fc = models.revenue_forecast(ev).toPandas()
    actual = models.daily_actuals(ev, "2024-01-01", "2024-03-31").toPandas()
    actual["dt"] = pd.to_datetime(actual.dt)
    fc["dt"] = pd.to_datetime(fc.dt)
    train = actual[actual.dt <= "2024-03-17"]
    baseline = train.groupby("categoria").real.mean()
    test = fc.merge(actual, on=["categoria", "dt"], how="left").fillna({"real": 0.0})
    assert (fc.previsto >= 0).all() and len(fc) == 14 * train.categoria.nunique()
    ours = (test.previsto - test.real).abs().sum()
    flat = (test.categoria.map(baseline) - test.real).abs().sum()
    assert ours <= 1.1 * flat


def test_propensity_auc_on_held_out_customers(spark, sf001):
    ev = events(spark, sf001)
    scored = models.repeat_buyer_propensity(ev, spark.read.parquet(f"{sf001}/consumidores.parquet")).toPandas()
    assert (scored.cliente_id % 2 == 1).all() and scored.probabilidade.between(0, 1).all()
    later = ev.where(F.col("data_venda") >= F.lit("2024-03-18").cast("timestamp")).select("cliente_id").distinct().toPandas()
    y = scored.cliente_id.isin(later.cliente_id).astype(int).to_numpy()
    ranks = pd.Series(scored.probabilidade).rank().to_numpy()
    pos, neg = y.sum(), len(y) - y.sum()
    auc = (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.65


def test_approx_distinct_within_bounds(spark, odd):
    ev = events(spark, odd)
    got = approx.approx_distinct_customers(ev).toPandas()
    exact = (
        ev.where(F.col("cliente_id").isNotNull())
        .groupBy(F.to_date("data_venda").alias("dt"), "categoria")
        .agg(F.countDistinct("cliente_id").alias("n"))
        .toPandas()
    )
    m = got.merge(exact, on=["dt", "categoria"], how="outer")
    assert m.n.notna().all() and m.clientes_aprox.notna().all()
    err = (m.clientes_aprox - m.n).abs()
    assert ((err <= 0.05 * m.n) | ((m.n < 40) & (err <= 2))).all()
    assert (m.clientes_aprox <= m.eventos).all() and (m.clientes_aprox >= 1).all()


def test_quantiles_within_rank_error(spark, odd):
    ev = events(spark, odd)
    got = approx.approx_revenue_quantiles(ev).toPandas()
    amounts = ev.select("categoria", F.col("valor_total").cast("double").alias("v")).toPandas()
    for _, row in got.iterrows():
        xs = np.sort(amounts[amounts.categoria.isna() if row.categoria is None else amounts.categoria == row.categoria].v.to_numpy())
        n = len(xs)
        assert n == row.eventos
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = xs[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = xs[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= est <= hi
        assert row.p50 <= row.p90 <= row.p99


def test_stratified_sample_is_reproducible_and_sized(spark, sf001):
    ev = events(spark, sf001)
    a = approx.stratified_sample(ev, 0.01, 5)
    b = approx.stratified_sample(ev.repartition(13), 0.01, 5)
    assert sorted(r.evento_id for r in a.collect()) == sorted(r.evento_id for r in b.collect())
    kept = {r.categoria: r["count"] for r in a.groupBy("categoria").count().collect()}
    for r in ev.groupBy("categoria").count().collect():
        n = r["count"]
        assert abs(kept.get(r.categoria, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert {r.peso for r in a.collect()} == {100.0}


def test_anomaly_scores_cover_every_event(spark, odd):
    scores = sales.sales_anomaly_scores(spark, odd)
    assert scores.count() == sales.queue_event_parse(spark, odd).count()
    assert scores.where(F.col("score").isNull()).count() == 0


def test_unknown_customers_get_the_hours_of_all_buyers(spark):
    """Made-up sales: three at 10:00 and one at 15:00 UTC, that one by an unknown buyer."""
    rows = [(1, 1, 5, 1, 10.0, "2024-01-01T10:00:00Z"), (2, 1, 5, 1, 10.0, "2024-01-02T10:00:00Z"), (3, 2, 5, 1, 10.0, "2024-01-01T10:00:00Z"), (4, None, 5, 1, 10.0, "2024-01-01T15:00:00Z")]
    sales = spark.createDataFrame(rows, "evento_id long, cliente_id long, produto_id long, quantidade int, valor_total double, data_venda string")
    products = spark.createDataFrame([(5, 10.0)], "produto_id long, preco_lista double")
    scores = models.anomaly_scores(sales.withColumn("data_venda", F.col("data_venda").cast("timestamp")), products).collect()
    rarity = {r.evento_id: round(r.raridade_horario, 6) for r in scores}
    assert rarity == {1: 0.0, 2: 0.0, 3: 0.0, 4: round(math.log(4), 6)}
