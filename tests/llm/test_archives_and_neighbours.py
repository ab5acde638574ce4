"""Archives against a plain description of their records; neighbours against brute force; the pipeline on dirty rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from saleslake.llm import archives, neighbours


def test_archives_round_trip(spark, scratch):
    pages = [(1, "u", "same"), (5, None, "same"), (3, "u\nv", "same"), (2, "u", None), (4, "u", ""), (None, "u", "same"), (9, "ü", "é" * 9000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives.write_archives(table, f"{scratch}/a", "2024-01-01T00:00:00Z")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in archives.read_archives(spark, f"{scratch}/a").collect()}
    assert got[5] == ("response", None, 4, b"same") and got[9] == ("response", None, 18000, "é".encode() * 9000)
    assert got[1] == got[3] == got[None] == ("revisit", 5, 4, None)
    assert got[4][0] == "response" and got[2] == ("revisit", 4, 0, None)
    archives.write_archives(table, f"{scratch}/b", "2024-01-01T00:00:00Z", min_revisit_bytes=5)
    assert archives.read_archives(spark, f"{scratch}/b").where("record_type = 'revisit'").isEmpty()
    archives.write_archives(table.limit(0), f"{scratch}/c", "2024-01-01T00:00:00Z")
    assert archives.read_archives(spark, f"{scratch}/c").isEmpty()


def test_malformed_records_are_refused():
    good = archives.record(1, "u", "2024-01-01T00:00:00Z", b"payload", archives.payload_digest(b"payload"), None)
    assert archives.parse_record(good)["payload"] == b"payload"
    for bad in (good[:-1], good + b"x", good.replace(b"payload\r", b"pAyload\r"), good.replace(b"WARC-Date", b"WARC-Dat"), b"", good[1:]):
        with pytest.raises(archives.ArchiveError):
            archives.parse_record(bad)
    with pytest.raises(archives.ArchiveError):
        list(archives.read_records(b"\x28\xb5\x2f\xfd" + bytes(30)))


def test_neighbours_are_exact(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(700, 16)).astype(np.float32)
    vectors[100:200] = vectors[0]  # many copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(800, None), (820, []), (840, [0.0] * 16), (860, [float("nan")] * 16), (880, [1.0] * 15 + [None]), (None, [1.0] * 16), (900, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 700, 20):
        scores = np.einsum("j,ij->i", vectors[q].astype(float), vectors.astype(float))
        nearest = sorted((-round(s, 9), i) for i, s in enumerate(scores.tolist()) if i != q)[:7]
        want += [(q, rank, i) for rank, (_, i) in enumerate(nearest, 1)]
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == want
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).isEmpty()


def test_stages_keep_the_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    good = {r.doc_id for r in spark.read.parquet(f"{odd}/labels.parquet").where("quality = 1").collect()}
    held = {r.doc_id for r in docs.where("text IS NOT NULL").select("doc_id").collect()} & good
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        assert len(held - {r.doc_id for r in kept.select("doc_id").collect()}) <= 0.01 * len(held)
    packed = corpus_pipeline.run(spark, odd)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty() and not packed.isEmpty()


def test_archives_stay_below_their_size(spark, scratch):
    """Made-up pages of random letters, which hardly compress."""
    random = np.random.default_rng(8)
    pages = [(i, f"http://x/{i}", "".join(map(chr, random.integers(97, 123, 5000)))) for i in range(300)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    archives.write_archives(rows, f"{scratch}/warc", date="2024-01-01T00:00:00Z", archive_bytes=100_000)
    sizes = [r.length for r in spark.read.format("binaryFile").load(f"{scratch}/warc").select("length").collect()]
    assert len(sizes) > 5 and max(sizes) < 100_000 + 32_768 + 6000
    got = {r.page_id: bytes(r.payload).decode() for r in archives.read_archives(spark, f"{scratch}/warc").collect()}
    assert got == {page_id: html for page_id, _, html in pages}
