"""Lasting revenue levels against every possible cut; customer records linked to planted variants."""

import datetime
import itertools
import math
import random
import statistics

from pyspark.sql import functions as F

from saleslake.operators import breaks, linkage


def every_cut(values, least):
    """The best cut found by trying all of them."""
    n = len(values)
    spread = lambda part: sum(abs(v - statistics.median_low(part)) for v in part)
    price = 2 * math.log(n) * spread(values) / n
    found = []
    for count in range(n // least + 1):
        for cuts in itertools.combinations(range(1, n), count):
            edges = [0, *cuts, n]
            parts = list(zip(edges, edges[1:]))
            if count == 0 or all(b - a >= least for a, b in parts):
                found.append((sum(spread(values[a:b]) for a, b in parts) + count * price, count, cuts, parts))
    least_total = min(f[0] for f in found)
    best = min((f for f in found if f[0] <= least_total + 1e-9), key=lambda f: f[1:3])
    return [(a, b - 1) for a, b in best[3]]


def test_periods_equal_the_best_of_all_cuts():
    draw = random.Random(3)
    for _ in range(150):
        n, least = draw.randint(1, 14), draw.randint(2, 4)
        values = [draw.randint(0, 3) + draw.choice((0, 9)) * (i > n // 2) for i in range(n)]
        assert breaks.level_periods(values, least) == every_cut(values, least), (values, least)
    assert breaks.level_periods([5] * 30) == [(0, 29)]


def test_levels_find_shifts_and_ignore_flash_sales(spark):
    """Made-up sales: Livros doubles on day 20, Bebidas has one huge day, Higiene sells only on the first day."""
    day = lambda i: datetime.datetime(2024, 1, 1, 12, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=i)
    rows = [("Livros", day(i), 100 + i % 3 + 100 * (i >= 20)) for i in range(40)]
    rows += [("Bebidas", day(i), 90000 if i == 9 else 50 + i % 2) for i in range(40)] + [("Higiene", day(0), 7), (None, day(60), 7), ("Livros", None, 7), ("Livros", day(3), None)]
    events = spark.createDataFrame(rows, "categoria string, data_venda timestamp, valor_total long")
    events = events.withColumn("valor_total", F.col("valor_total").cast("decimal(18,2)"))
    got = {(r.categoria, r.inicio.isoformat(), r.fim.isoformat(), r.nivel) for r in breaks.revenue_levels(events).collect()}
    assert got == {
        ("Livros", "2024-01-01", "2024-01-20", 101.0), ("Livros", "2024-01-21", "2024-02-09", 201.0),
        ("Bebidas", "2024-01-01", "2024-02-09", 50.5), ("Higiene", "2024-01-01", "2024-02-09", 0.0),
    }
    assert breaks.revenue_levels(events.limit(0)).count() == 0


def test_misspelt_and_shortened_records_are_linked(spark, sf001):
    """Second records made up for the test: a letter dropped, the surname or the e-mail missing."""
    people = spark.read.parquet(f"{sf001}/consumidores.parquet").where("cliente_id <> 1000000000")
    kind = F.col("cliente_id") % 9
    second = people.where(kind < 3).withColumn("nome", F.when(kind == 0, F.expr("overlay(trim(nome) placing '' from 3 for 1)")).when(kind == 1, F.expr("substring_index(trim(nome), ' ', 1)")).otherwise(F.upper("nome")))
    second = second.withColumn("email", F.when(kind == 1, F.col("email"))).withColumn("cliente_id", -F.col("cliente_id"))
    links = linkage.link_customers(people.union(second)).toPandas()
    right = (links.id_a == -links.id_b).sum()
    assert right >= 0.95 * len(links) and right >= 0.9 * second.count()
    assert links.probabilidade.between(0.5, 1).all() and (links.id_a < links.id_b).all()


def test_equal_records_link_to_one_and_common_names_do_not(spark, sf001):
    """Made-up copies of one customer, and many people of whom only a common first name is known."""
    people = spark.read.parquet(f"{sf001}/consumidores.parquet").where("cliente_id <> 1000000000")
    one = people.where("cliente_id = 1000000001")
    copies = spark.range(1, 201).select("id").crossJoin(one.drop("cliente_id")).withColumnRenamed("id", "cliente_id")
    bare = spark.range(1001, 1301).select(F.col("id").alias("cliente_id"), F.lit("Maria").alias("nome"), *[F.lit(None).cast("string").alias(c) for c in linkage.FIELDS], F.lit(None).cast("timestamp").alias("criado_em"))
    rows = people.unionByName(copies).unionByName(bare).unionByName(one)
    links = {(r.id_a, r.id_b) for r in linkage.link_customers(rows).collect()}
    assert {(1, i) for i in [*range(2, 201), 1000000001]} <= links
    assert not any(1000 < a < 1301 or 1000 < b < 1301 for a, b in links)
    assert linkage.link_customers(people.limit(0)).count() == 0
