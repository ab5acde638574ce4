"""Stages of the corpus pipeline on small made-up documents."""

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", len(text)) for i, text, lang in rows], SCHEMA)


def test_languages_without_spaces_stay(spark):
    random = np.random.default_rng(2)
    signs = [chr(0x4E00 + i) for i in range(3000)]
    phrases = ["".join(random.choice(signs, 8)) for _ in range(200)]
    words = ["".join(random.choice(list("abcdefghij"), 5)) for _ in range(500)]
    part = lambda: random.choice(phrases) if random.random() < 0.35 else "".join(random.choice(signs, 12))
    rows = [(i, "".join(part() for _ in range(40)), "zh") for i in range(300)]
    rows += [(i, " ".join(random.choice(words, 80)), "en") for i in range(300, 600)]
    rows.append((600, " ".join("".join(random.choice(list("qrstuvwxyz"), 7)) for _ in range(80)), None))
    left = {r.doc_id for r in corpus_pipeline.known_language(spark, documents(spark, rows), "").collect()}
    assert left == set(range(600))


def test_one_row_of_each_near_duplicate_group_stays(spark):
    random = np.random.default_rng(4)
    a, b, c, d = (" ".join(f"w{n}" for n in random.integers(0, 9999, 60)) for _ in range(4))
    # Loaded twice under one id; without an id; and an id shared by a copy and a text of its own.
    rows = [(5, a, "en"), (5, a, "en"), (None, b, "en"), (None, b, "en"), (7, a, "en"), (7, c, "en"), (9, d, "en"), (8, d, "en")]
    left = corpus_pipeline.without_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(5, a), (0, b), (7, c), (8, d)])
