"""Each operator against a plain computation of the same result, on small made-up rows and on the dirty tables."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saleslake.llm import byte_bpe, language_id, licenses, near_duplicates, packing, passages, quality_classifier, quality_rules
from saleslake.llm.fm_index import FmIndex
from saleslake.llm.pretokens import SPLIT_PATTERN
from saleslake.llm.words import split_words

COLUMNS = "doc_id long, text string, lang string, source string, n_words double, score string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: odd ones, copies, near copies and a shared passage; a column whose name clashes."""
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("abcdefgh"), 5)) for _ in range(4000)]
    text = lambda n: " ".join(random.choice(words, n))
    base, passage = text(120), text(40)
    near = base.split()
    near[60] = "changed"
    texts = [
        None, "", " \t\n ", "a", "Ein Wort", base, base, " ".join(near), base.upper(), f"{text(20)} {passage} {text(9)}",
        f"{passage}\n{text(30)}", "x " * 500, "é́日本語 <unk> <|endoftext|> 😀\x00\x1c\x85 end", text(3000), text(14), "¡Hola! ¿qué?",
    ]
    ids = [*range(100, 100 - len(texts), -1)]
    out = [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else "s", 0.5, "x") for i, t in zip(ids, texts)]
    return [*out, out[5], (None, base, "en", "s", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def words_of(text):
    return (text or "").encode().split()


def test_words_are_split_like_bytes(rows):
    texts = pa.array([r[1] for r in rows])
    found = [w.data[a:b].tobytes() for w in split_words(texts) for a, b in zip(w.starts, w.ends)]
    assert found == [word for r in rows for word in words_of(r[1])]
    hashes = np.concatenate([w.hashes for w in split_words(texts)])
    assert len(set(hashes.tolist())) == len(set(found))


def test_byte_bpe_matches_another_encoder_and_decodes_exactly(docs, empty):
    import tiktoken

    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    with open(rank_file, "rb") as file:
        tokens = byte_bpe.read_ranks(file.read())
    other = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = sorted((r.text or "") for r in docs.collect())
    got = byte_bpe.encode_texts(docs, rank_file).collect()
    assert sorted(bytes(r.decoded).decode() for r in got) == texts
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == other.encode_ordinary(bytes(r.decoded).decode())
    assert byte_bpe.encode_texts(empty, rank_file).isEmpty()


def test_packing_is_gapless_and_tight(docs, empty):
    got = packing.pack_documents(docs, packing.default_vocabulary_file(), capacity=64).toPandas()
    assert got.groupby("sequence_id").length.sum().max() <= 64
    got = got.sort_values(["sequence_id", "offset"])
    assert (got.groupby("sequence_id").length.cumsum() - got.length == got.offset).all()
    assert len(got[got.piece == 0]) == docs.count()
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 64) + 1
    assert packing.pack_documents(empty, packing.default_vocabulary_file()).isEmpty()


def test_packed_ids_are_those_of_the_library(spark):
    """Special tokens, odd white space and very long runs of one character among them."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(packing.default_vocabulary_file())
    texts = ["a <|endoftext|> b", "<|endoftext|>", " " * 1_000_000, "\n" * 9 + "\x1c\u3000 x", "z" * 300_000, "Wort, " * 400_000, None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = packing.pack_documents(rows, packing.default_vocabulary_file()).collect()
    for doc_id, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        pieces = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start : r.start + r.length]) for r in pieces]
        assert sum(r.length for r in pieces) == len(ids)


def test_bins_are_nearly_as_few_as_possible():
    """Against every way of packing some small sets of lengths."""

    def fewest(lengths, capacity):
        best = len(lengths)

        def place(left, bins):
            nonlocal best
            if not left:
                best = min(best, len(bins))
            elif len(bins) <= best:
                for k, room in enumerate(bins):
                    if room >= left[0]:
                        place(left[1:], [*bins[:k], room - left[0], *bins[k + 1 :]])
                place(left[1:], [*bins, capacity - left[0]])

        place(sorted(lengths, reverse=True), [])
        return best

    random, extra = np.random.default_rng(5), []
    for _ in range(60):
        lengths = random.integers(1, 13, 8).tolist()
        slots = sorted(packing.pack_lengths(collections.Counter(lengths), 16))
        ends = [after.rank if after.length == slot.length else lengths.count(slot.length) for slot, after in zip(slots, [*slots[1:], slots[0]])]
        ends[-1] = lengths.count(slots[-1].length)
        used = max(slot.sequence + (end - slot.rank) // slot.each for slot, end in zip(slots, ends))
        extra.append(used - fewest(lengths, 16))
    assert min(extra) == 0 and max(extra) <= 1 and sum(extra) <= 3


def test_bins_hold_the_fullest_combination():
    assert packing.fullest({6: 1, 5: 1, 4: 1, 3: 1}, 10) == {6: 1, 4: 1}
    assert packing.fullest({7: 3, 2: 5}, 20) == {7: 2, 2: 3}
    slots = packing.pack_lengths({3: 1000, 7: 1000}, 10)
    assert len(slots) == 2 and {s.offset for s in slots} == {0, 7}


def test_index_finds_every_run():
    text = np.append(np.random.default_rng(1).integers(1, 5, 299), 0)
    index = FmIndex(text, 4)
    patterns = np.stack([text[i : i + 4] for i in range(290)])
    for pattern, low, high in zip(patterns, *index.find(patterns)):
        assert sorted(index.order[low:high]) == [i for i in range(296) if (text[i : i + 4] == pattern).all()]


def expected_passages(rows, window=13):
    first, kept, runs = {}, {}, {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda r: r[0]):
        words = words_of(text)
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i : i + window]), doc_id) < doc_id:
                gone[i : i + window] = [True] * window
        kept[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
        edges = [i for i in range(len(words) + 1) if (i < len(words) and gone[i]) != (i > 0 and gone[i - 1])]
        runs[doc_id] = [(a, b - a, first[tuple(words[a : a + window])]) for a, b in zip(edges[::2], edges[1::2])]
    return kept, runs


def test_repeated_passages_are_removed(docs, rows, empty):
    want, runs = expected_passages(rows)
    assert sum(removed for _, removed, _ in want.values()) > 200
    got = passages.remove_repeated_passages(docs, joint=" ").collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.n_removed == 0
        else:
            assert (r.n_words, r.n_removed, r.text) == want[r.doc_id]
            assert [tuple(run) for run in r.repeated] == runs[r.doc_id]
    layout = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert all(words_of(layout[i].text) == words_of(text) for i, (_, _, text) in want.items())
    assert passages.remove_repeated_passages(empty).isEmpty()


def expected_groups(texts, size, percent):
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().translate(lower).split()
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    label = {doc_id: doc_id for doc_id in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label, {doc_id: len(values) for doc_id, values in sets.items()}


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicate_groups(spark, docs, rows, size, percent):
    random = np.random.default_rng(size)
    base, texts = [f"w{i}" for i in range(90)], {r[0]: r[1] for r in rows if r[0] is not None}
    for i in range(60):  # made-up chain and ball of near copies around the threshold
        words = list(base)
        for at in random.choice(len(base), random.integers(1, 5), replace=False):
            words[at] = f"x{random.integers(6)}"
        texts[1000 + i] = " ".join(words)
    table = spark.createDataFrame([*texts.items(), (None, "a b c")], "doc_id long, text string")
    label, sizes = expected_groups(texts, size, percent)
    for r in near_duplicates.near_duplicate_groups(table, size, percent).collect():
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.component_id, r.n_shingles, r.kept) == (label[r.doc_id], sizes[r.doc_id], label[r.doc_id] == r.doc_id)


def test_near_duplicates_of_nothing(empty):
    assert near_duplicates.near_duplicate_groups(empty).isEmpty()


def test_statistics_of_the_rules(docs, rows, empty):
    got = quality_rules.judge_texts(docs).collect()
    want = collections.Counter()
    for r in rows:
        text = r[1] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        signs = len(re.findall(r"[#*$%&|<>]", text))
        want[r[0], len(words), sum(map(len, words)), signs, len(lines) - len(set(lines)), len(repeated)] += 1
    assert want == collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in got)
    assert quality_rules.judge_texts(empty).isEmpty()


def test_rules_reject_table_debris_and_keep_good_texts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    judged = quality_rules.judge_texts(docs).where("NOT base_failed").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    judged = judged.join(docs.select("doc_id", F.expr("text LIKE '% | % | %'").alias("debris")), "doc_id").toPandas()
    debris, good = judged[judged.debris & (judged.quality == 0)], judged[judged.quality == 1]
    assert len(debris) > 5 and debris.kept.mean() < 0.1
    assert len(good) > 100 and good.kept.mean() > 0.99


def test_outliers_do_not_hide_each_other(spark):
    random = np.random.default_rng(5)
    good = random.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 900)
    bad = random.normal([4, -4], 0.1, (100, 2))
    table = spark.createDataFrame([("p", float(a), float(b), i) for i, (a, b) in enumerate([*good, *bad])], "part string, a double, b double, i int")
    distance = {r.i: r.distance for r in quality_rules.robust_distances(table, {"a": 0.01, "b": 0.01}).collect()}
    assert min(distance[i] for i in range(900, 1000)) > 100
    assert np.mean([distance[i] < 14 for i in range(900)]) > 0.98


def test_estimates_concentrate_until_they_settle(spark):
    """Two groups; one starts far from its core and takes many steps."""
    random, floor = np.random.default_rng(8), 0.01
    groups = {"p": random.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 600), "q": random.normal(3, 1, (400, 2))}
    groups["p"][:140] = random.normal([2, -1], 0.8, (140, 2))
    table = spark.createDataFrame([(part, float(a), float(b), i) for part, rows in groups.items() for i, (a, b) in enumerate(rows)], "part string, a double, b double, i int")
    got = {(r.part, r.i): r.distance for r in quality_rules.robust_distances(table, {"a": floor, "b": floor}).collect()}
    for part, rows in groups.items():
        centre = np.median(rows, axis=0)
        scatter = np.diag((1.4826 * np.median(abs(rows - centre), axis=0)) ** 2)
        for _ in range(200):
            away = np.einsum("ij,jk,ik->i", rows - centre, np.linalg.inv(scatter), rows - centre)
            core = rows[away <= np.sort(away)[int(np.ceil(quality_rules.CORE * len(rows))) - 1]]
            centre, scatter = core.mean(axis=0), quality_rules.CORE_SCATTER * np.cov(core.T, bias=True) + floor**2 * np.eye(2)
        assert np.allclose([got[part, i] for i in range(len(rows))], away, rtol=0.05, atol=0.05)


def test_licence_notices_and_expressions(docs, empty):
    scan = dict(zip(("words", "base", "first", "last", "base_labels", "labels", "score"), licenses.scan("Under  the MIT-license. cc by nc; CC-BY-NC x")))
    assert scan == {"words": 11, "base": 3, "first": 0, "last": 7, "base_labels": "cc-by-nc,mit", "labels": "cc-by-nc,mit", "score": 0.2}
    assert licenses.scan("// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\nx")[5:] == ("gpl-2,mit", 1.0)
    assert licenses.evaluate("MIT OR GPL-2.0 AND CC-BY-NC-4.0")[1] == 1.0
    assert licenses.evaluate("(MIT OR GPL-2.0) AND CC-BY-NC-4.0")[1] == 0.2
    assert licenses.evaluate("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl-2"}, 0.75)
    assert licenses.evaluate("MIT AND (") == ({"mit"}, 1.0) and licenses.evaluate("") == (set(), 0.0)
    assert licenses.scan_licenses(docs).count() == docs.count() and licenses.scan_licenses(empty).isEmpty()


@pytest.mark.parametrize(
    ("line", "labels", "score"),
    [
        ("MIT This file is part of Foo, see README", "mit", 1.0),
        ("Apache-2.0 OR MIT */ int main(void)", "apache-2,mit", 1.0),
        ("GPL-3.0-or-later-->", "gpl-3", 0.5),
        ("MIT</p> GPL-2.0", "mit", 1.0),
        ("MIT and the files below are under BSD-2-Clause", "mit", 1.0),
        ("mit or apache-2.0. See below", "apache-2,mit", 1.0),
        ("(MIT AND (GPL-2.0-only WITH Classpath-exception-2.0)) more", "gpl-2,mit", 0.75),
        ("LicenseRef-Own text", "licenseref-own", 0.3),
        ("see the licence file", "", 0.0),
        ("MIT AND", "mit", 1.0),
    ],
)
def test_licence_expressions_end_with_their_grammar(line, labels, score):
    assert licenses.scan(f"# SPDX-License-Identifier: {line}\nNext line")[5:] == (labels, score)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("MIT and others under BSD-2-Clause\nBSD-2-Clause applies", "bsd-2-clause,mit"),
        ("MIT. Parts are under BSD-2-Clause", "bsd-2-clause,mit"),
        ("MIT */ /* BSD-3-Clause */", "bsd-3-clause,mit"),
        ("MIT for this, SPDX-License-Identifier: BSD-3-Clause for that", "bsd-3-clause,mit"),
        ("MIT, parts released into the public domain", "mit,public-domain"),
        ("see BSD-2-Clause", "bsd-2-clause"),
        ("MIT, not CC BY NC", "cc-by-nc,mit"),
    ],
)
def test_only_bare_names_in_the_sentence_of_an_expression_are_left_out(text, labels):
    assert licenses.scan(f"SPDX-License-Identifier: {text}")[5] == labels


def test_licence_places_equal_a_plain_search(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licenses.scan_licenses(table).collect()}
    found = 0
    for r in table.collect():
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (r.text or "").encode()))
        places = []
        for phrase, label in licenses.BASE_PHRASES.items():
            parts = phrase.encode().split()
            places += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
        labels = ",".join(sorted({label for _, label in places}))
        first, last = (min(places)[0], max(places)[0]) if places else (None, None)
        assert got[r.doc_id] == (len(words), len(places), first, last, labels)
        found += len(places)
    assert found


def test_held_out_accuracy(spark, odd, data_dir):
    root = f"{data_dir}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    held = [r for r in language_id.documents_language(spark, root).collect() if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in held]) > 0.98
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    held = [r for r in quality_classifier.documents_quality(spark, root).collect() if r.held_out and r.doc_id in quality]
    assert len(held) > 50 and np.mean([quality[r.doc_id] == r.predicted for r in held]) > 0.97


def test_models_take_odd_rows(spark, docs, empty):
    labels = spark.createDataFrame([(100, 1), (95, 0), (94, None), (7, 1)], "doc_id long, quality int")
    for learned in (docs, empty):
        model = quality_classifier.learn_quality(learned, labels)
        scores = [r.score for r in quality_classifier.score_quality(docs, model).select("score").collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
        filters = language_id.learn_languages(learned)
        for r in language_id.predict_languages(docs, filters, keep_text=True).select("text", "lang_pred").collect():
            blank = not any(c.isalpha() for c in r.text or "") or learned is empty
            assert (r.lang_pred == language_id.UNKNOWN) == blank


def test_digest_of_kept_words(spark, odd):
    want = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    want, _ = expected_passages(list(want.items()))
    for r in passages.documents_without_repeats(spark, odd).collect():
        n, removed, text = want[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, removed, hashlib.sha256(text.encode()).hexdigest())
