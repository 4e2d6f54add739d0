"""Token counts, token files and packing against the tokenizer library itself."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stationlake.llm.packing import ShardIndex, pack_documents, sequence_ends, window_order
from stationlake.llm.token_counts import count_tokens
from stationlake.llm.token_files import EliasFano, read_token_files, write_token_files
from stationlake.llm.tokenizing import SpacelessEncoder
from stationlake.session import new_work_dir

SCHEMA = "doc_id bigint, text string, n_tokens string, ids string"
# Made up for the tests: odd spacing, contractions, special strings and scripts.
ODD = [
    None, "", " ", "a ", " a", "a  b", "x\tb\n\nc \n d", "don't stop's it's. 'S 'll", "a.b,c..d.,e ?.. 3.14",
    "<|endoftext|> foo <|endoftext|>", "A<|ENDOFTEXT|>B <|endoftext|>,", "İstanbul ẞ ΟΔΟΣ.", "é .́a, .̸",
    "a\x1cb \x1c c", "中文 字符,。 １２", "a\x0bb\x0c c\r\n d", "x  y  z", "word " * 9000, "repeated", "repeated",
]


@pytest.fixture(scope="module")
def vocabulary():
    return {k: os.path.join(os.environ["TOKENIZER_DIR"], v)
            for k, v in (("word", "word_bpe_49k.json"), ("byte", "byte_bpe_50k.json"))}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(ODD)] + [(None, "no id", None, None), (3, "same id", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def expected(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_counts_equal_the_library(docs, vocabulary):
    got = sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in count_tokens(docs, vocabulary["byte"]).collect())
    want = sorted((r.doc_id or -1, len((r.text or "").encode()), len(expected(vocabulary["byte"], r.text)))
                  for r in docs.collect())
    assert got == want


def test_token_files_round_trip_in_document_order(spark, docs, vocabulary):
    path = new_work_dir(spark, "token-files-test")
    write_token_files(docs, path, vocabulary["word"], end_id=1)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    texts = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text is not None, r.text))
    start = 0
    for row, doc in zip(got, texts, strict=True):
        ids = [*expected(vocabulary["word"], doc.text), 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert bytes(row.ids) == np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_packing_places_every_token_once(docs, vocabulary):
    pieces = pack_documents(docs, vocabulary["word"], end_id=2, window=512).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(p.ids) == 4 * p.length and p.length > 0
        found.setdefault((p.doc_id, p.doc_tokens), []).append(p)
    total = sum(len(expected(vocabulary["word"], r.text)) + 1 for r in docs.collect())
    assert sum(p.length for p in pieces) == total
    long = next(r for r in docs.collect() if r.text and len(r.text) > 9000)
    ids = [*expected(vocabulary["word"], long.text), 2]
    assert b"".join(p.ids for p in found[long.doc_id, len(ids)]) == np.array(ids, "<u4").tobytes()
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    # Whole windows, or powers of two at the end of a shard: no padding at all.
    assert all(n <= 512 and n & (n - 1) == 0 for n in sequences.values())


def test_a_window_holds_related_documents(spark, vocabulary):
    themes = ["river boat water fish harbour", "violin concert opera singer stage"]
    rows = [(i, " ".join([themes[i % 2]] * 5)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    pieces = pack_documents(docs, vocabulary["word"], end_id=2, window=128).collect()
    mixed = {}
    for p in pieces:
        mixed.setdefault(p.sequence_id, set()).add(p.doc_id % 2)
    assert sum(len(themes) > 1 for themes in mixed.values()) <= 2


def test_random_texts_have_the_library_s_ids(vocabulary):
    rng = random.Random(7)
    signs = [*"abJHTWéßİıſΣς'.,;:!?-_()01 \t\n<|>=~日한", "\u030c", "\u0331", "\u0308", "\u0338", "'s", " The"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    ids, starts = SpacelessEncoder(vocabulary["word"]).encode(pa.array(texts))
    library = Tokenizer.from_file(vocabulary["word"]).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [e.ids for e in library]


def test_related_documents_of_all_files_meet(spark, vocabulary):
    # Each theme has one document in each of 20 partitions, far apart from the others.
    rows = [(20 * part + theme, f"theme{'abcdefghijklmnopqrst'[theme] * 4} " * 30) for part in range(20) for theme in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartitionByRange(20, "doc_id")
    together = {}
    for p in pack_documents(docs, vocabulary["word"], end_id=2, window=1024).collect():
        together.setdefault(p.sequence_id, []).append(p.doc_id % 20)
    assert sum(len(set(themes)) for themes in together.values()) < 0.3 * sum(map(len, together.values()))


def test_neighbours_follow_the_bm25_formula():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 40, rng.integers(1, 50)) for _ in range(30)]
    starts = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    idf, mean = rng.uniform(0.1, 5, 40), starts[-1] / 30
    index = ShardIndex(np.concatenate(texts), starts, idf, mean)
    for seed in range(30):
        scores = {}
        for k, text in enumerate(texts):
            tf = {t: (text == t).sum() for t in set(texts[seed]) & set(text)}
            score = sum(idf[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(text) / mean)) for t, n in tf.items())
            if score:
                scores[k] = score
        got = index.neighbours(seed)
        assert set(got) == set(scores)
        assert np.all(np.diff([scores[k] for k in got]) < 1e-4)


def test_a_window_of_many_short_texts_holds_one_theme():
    lengths = np.full(100, 4)
    ids = np.repeat(np.arange(100) % 2, 4)
    index = ShardIndex(ids, np.arange(0, 401, 4), np.ones(2), 4.0)
    assert set(window_order(index, lengths, 200)[:50] % 2) == {0}


def test_neighbours_may_share_only_a_common_term():
    ids, idf = np.array([*range(70), 69, 80, 90]), np.ones(100)
    idf[69] = 0.5
    index = ShardIndex(ids, np.array([0, 70, 72, 73]), idf, 24.0)
    index.unused[0] = False
    assert index.neighbours(0).tolist() == [1]


def test_sequence_ends_cut_the_rest_at_powers_of_two():
    assert list(sequence_ends(4096 * 2 + 3000, 4096)[:3]) == [4096, 8192, 8192 + 2048]
    assert sequence_ends(0, 4096).size == 0 and sequence_ends(5, 8).tolist() == [4, 5]


def test_empty_tables(spark, docs, vocabulary):
    empty = docs.where("false")
    assert count_tokens(empty, vocabulary["byte"]).count() == 0
    assert pack_documents(empty, vocabulary["word"], end_id=2).count() == 0
    path = new_work_dir(spark, "token-files-test")
    write_token_files(empty, path, vocabulary["word"], end_id=1)
    assert read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("values", [[0], [7], [0, 0, 0], [1, 1, 5, 5000, 5000], list(range(0, 90_000, 7))])
def test_elias_fano_selects_any_value(values):
    values = np.array(values, np.int64)
    code = EliasFano.encode(values)
    assert (code.select(np.arange(len(values))) == values).all()
    assert (code.select(np.array([len(values) - 1, 0])) == values[[-1, 0]]).all()
