"""Token-id files, embedding whitening and fill-in-middle texts against plain computations of the same results."""

import hashlib
import zlib

import numpy as np
import pytest

from saleslake.llm import infilling, token_files, whitening
from saleslake.llm.vocabulary import default_vocabulary_file

DOCUMENTS = "doc_id long, text string, row long, n string"
VECTORS = "vec_id long, embedding array<float>, length string, n int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, one of several MiB, and ones that hold marks or special tokens."""
    long = "Ünd so weiter, 日本語 and on. " * 150_000
    return [None, "", " ", "a", "<", "ab<P", "S>x", "has <S> inside", "é́😀\x00\x85", "a <|endoftext|> b", "word " * 5000, long]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 7 % 31, text, 1, "x") for i, text in enumerate(texts * 3)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, "no id", None, None), (None, None, None, None)], DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


# Token files


@pytest.mark.parametrize("percent", [0, 50, 90, 100])
@pytest.mark.parametrize("count", [1, 255, 256, 257, 3000])
def test_blocks_give_back_their_ids(percent, count):
    random = np.random.default_rng(count)
    for largest in (1, 2, 300, 50_257, 2**32):
        ids = random.integers(0, largest, count, dtype=np.uint64).astype("<u4")
        ids[::19] = random.choice([0, 7, 2**31 + 5])
        data, starts, size = token_files.encode_blocks(ids, percent)
        found = token_files.decode_blocks(np.frombuffer(data, np.uint8), starts[:-1], size)
        assert starts[-1] == len(data) and (found[:count] == ids).all()


def test_any_span_of_a_segment_can_be_read():
    ids = np.random.default_rng(1).integers(0, 50_000, 5000).astype("<u4")
    data = token_files.write_segment(3, 40, [5, None], [ids[:1200].tobytes(), ids[1200:].tobytes()]) + token_files.LINE_END
    (segment,) = token_files.read_segments(memoryview(data * 1))
    assert (segment.task, segment.before, segment.doc_ids, segment.first.tolist()) == (3, 40, [5, None], [0, 1200, 5000])
    for start, end in ((0, 5000), (255, 257), (1200, 1201), (4999, 5000), (7, 7)):
        assert (segment.ids(start, end) == ids[start:end]).all()
    assert len(list(token_files.read_segments(memoryview(data * 3)))) == 3
    for broken in (data[:-1], data[:20], b"x" + data):
        with pytest.raises(token_files.TokenFileError):
            list(token_files.read_segments(memoryview(broken)))


def test_token_files_hold_every_document_in_order(spark, docs, no_docs, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_vocabulary_file())
    token_files.write_token_files(docs, default_vocabulary_file(), f"{scratch}/ids")
    got = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i or 0))
    known = {}
    for text in {r.text or "" for r in docs.collect()}:
        known[text] = np.array([*library.encode(text, add_special_tokens=False).ids, token_files.END_ID], "<u4").tobytes()
    assert sorted(bytes(r.ids) for r in got) == sorted(known[r.text or ""] for r in docs.collect())
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.n_tokens == len(r.ids) // 4 for r in got)
    token_files.write_token_files(no_docs, default_vocabulary_file(), f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").isEmpty()


# Whitening


@pytest.mark.parametrize("largest", [1, 2, 1000, 1 << 20, 1 << 40, 1 << 61])
def test_products_are_exact(largest):
    x = np.random.default_rng(2).integers(-largest, largest, (500, 4))
    scatter = whitening.Scatter(4)
    for part in (x[:1], x[1:65], x[65:]):
        scatter.add(part)
    whole = x.astype(object)
    assert scatter.n == 500 and (scatter.sums == whole.sum(axis=0)).all()
    assert (np.triu(scatter.products) == np.triu(whole.T @ whole)).all()
    added = {}
    for _, i, j, limb, value in scatter.rows():
        added[i, j] = added.get((i, j), 0) + (value << 32 * limb)
    assert added[-1, -1] == 500 and added[1, 3] == (whole[:, 1] * whole[:, 3]).sum()


def test_whitened_vectors_equal_a_plain_computation(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(400, 12)) @ random.normal(size=(12, 12))).astype(np.float32)
    rows = [(i // 2, v.tolist(), "x", 0) for i, v in enumerate(vectors)]
    odd = [[None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, None, []]
    df = spark.createDataFrame([*rows, *((i, v, None, None) for i, v in enumerate(odd))], VECTORS).repartition(7)
    got = whitening.whitened_components(df).toPandas()
    x = np.floor(1024 * vectors.astype(float)) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ axes[:, ::-1] / np.sqrt(values[::-1]))[:, :8]
    exact = x.astype(int).astype(object)
    far = sorted(((len(x) * exact - exact.sum(axis=0)) ** 2).sum(axis=1))
    assert len(got) == 8 * len(x) and set(got.n) == {len(x)} and got.identity_error.max() < 1e-9
    assert sorted(map(int, got.deviation[got.component == 1])) == far
    for k in range(8):
        mine = got[got.component == k + 1]
        assert np.allclose(np.sort(np.abs(mine.whitened)), np.sort(np.abs(want[:, k])), atol=1e-9)
        assert np.allclose(mine.explained, values[::-1][k] / values.sum(), rtol=1e-9)


def test_odd_sets_of_vectors(spark):
    rows = lambda vectors: spark.createDataFrame([(i, v, "x", 0) for i, v in enumerate(vectors)], VECTORS)
    assert whitening.whitened_components(rows([])).isEmpty()
    one = whitening.whitened_components(rows([[1.0, 2.0]])).collect()
    assert [(r.component, r.deviation, r.whitened, r.explained) for r in one] == [(1, 0, None, None), (2, 0, None, None)]
    mixed = whitening.whitened_components(rows([[1.0], [3.0], [1.0, 5.0], [2.0, 5.0], [3e38, 0.0]])).collect()
    assert sorted((r.vec_id, r.component, r.n) for r in mixed) == [(0, 1, 2), (1, 1, 2), *((i, k, 3) for i in (2, 3, 4) for k in (1, 2))]
    assert sorted(r.whitened for r in mixed if r.vec_id < 2) == [-1, 1]


# Fill-in-middle


@pytest.mark.parametrize(("start", "middle", "end"), [(0, 0, 9), (0, 9, 9), (2, 5, 9), (1, 2, 8), (3, 3, 3)])
def test_rotation_exchanges_two_segments(start, middle, end):
    buffer = np.arange(9, dtype=np.uint8)
    want = [*buffer[:start], *buffer[middle:end], *buffer[start:middle], *buffer[end:]]
    infilling.rotate(buffer, start, middle, end)
    assert buffer.tolist() == want


def test_infilling_equals_slices_and_restores_exactly(docs, no_docs):
    got = infilling.restore_texts(infilling.fill_in_middle(docs)).collect()
    want = []
    for r in docs.collect():
        text = r.text or ""
        digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        one, two, share, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
        a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or share % 100 >= 90:
            want.append((r.doc_id, len(text), "plain", None, None, text, text))
        elif order % 100 < 20:
            want.append((r.doc_id, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", text))
        else:
            want.append((r.doc_id, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", text))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infilling.restore_texts(infilling.fill_in_middle(no_docs)).isEmpty()
