"""Baskets that are split, a star schema built twice, and queue monitors read in many batches with a restart."""

import collections
import itertools

import pytest
from pyspark.sql import functions as F

from saleslake.operators import baskets

SALES = "cliente_id long, produto_id long, data_venda string"


def test_split_baskets_give_every_pair(spark):
    """Made-up sales: one basket of 40 products, small ones, a repeated product, unknown buyers."""
    rows = [(1, p, "2024-01-01T10:00:00Z") for p in range(40)] + [(1, 3, "2024-01-01T11:00:00Z"), (1, 3, "2024-01-02T00:00:00Z")]
    rows += [(2, p, "2024-01-01T23:59:59Z") for p in (5, 7)] + [(None, 5, "2024-01-01T10:00:00Z"), (1000000000, 5, "2024-01-01T10:00:00Z"), (3, None, "2024-01-01T10:00:00Z")]
    sales = spark.createDataFrame(rows, SALES).withColumn("data_venda", F.col("data_venda").cast("timestamp"))
    held = collections.defaultdict(set)
    for buyer, product, when in rows:
        if buyer not in (None, 1000000000) and product is not None:
            held[buyer, when[:10]].add(product)
    single = collections.Counter(p for basket in held.values() for p in basket)
    pairs = collections.Counter(pair for basket in held.values() for pair in itertools.combinations(sorted(basket), 2))
    want = {(a, b, n, single[a], single[b], n * len(held) / (single[a] * single[b])) for (a, b), n in pairs.items()}
    for block in (3, 64):
        assert {tuple(r) for r in baskets.bought_together(sales, block).collect()} == want
