"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact confirmation.

A document is the set of its five-word shingles. Documents with equal sets are
one class from the start, so thousands of exact copies cost no more than one.
MinHash bands put similar classes into common buckets. A candidate pair is
then compared batch by batch of its signatures: as soon as the posterior
probability that it reaches the wanted similarity falls below the accepted
miss probability, it is dropped. Survivors are confirmed on their full sets.

Large groups are never expanded into pairs. First every class is compared with
the most central classes of its buckets, which joins a group of copies to the
text they come from. Only classes of a bucket that are still apart after that
are compared with each other. Variants of one text often miss the wanted
similarity by so little that signatures cannot tell. There a bitmap of each set
gives a lower bound of how many shingles differ, which never rules out a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stationlake.llm.batches import as_text, by_bytes, split_words
from stationlake.llm.components import connected_components
from stationlake.llm.storage import keeping_last, stored
from stationlake.operators.joins import checked_broadcast

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
# Signature values kept for comparison, four bits each, and how many make a batch.
HASHES, BATCH = 512, 64
# Batches compared before each decision.
DECISIONS = (1, 2, 4, 8)
LONGS = HASHES // 16
MISS_PROBABILITY = 1e-4
# Bits that tell whether an odd number of a set's shingles fall on them, as a power of two.
PARITY_BITS = 11
PARITY_LONGS = (1 << PARITY_BITS) // 64

_ODD = np.random.default_rng(20).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Documents hashed together; their number and a shingle's hash share 64 bits.
_DOC_BITS = 13


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of up to 8,192 texts, and where each text's begin.

    Words are separated by ASCII white space and compared without the case of
    A to Z. A text of fewer words than a shingle has one shingle of all of them.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.vocabulary.to_pylist()),
                         np.uint64, len(words.vocabulary))
    starts, count = words.starts[:-1], np.diff(words.starts)
    number = np.where(count > 0, np.maximum(count - SHINGLE_WORDS + 1, 1), 0)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), number)
    first = np.arange(number.sum()) + np.repeat(starts - (np.cumsum(number) - number), number)
    end = np.repeat(words.starts[1:], number)
    own = np.append(hashes[words.codes], np.uint64(0))
    value = np.zeros(len(first), np.uint64)
    for k in range(SHINGLE_WORDS):
        at = first + k
        value = (value ^ np.where(at < end, own[np.minimum(at, len(own) - 1)], np.uint64(k + 1))) * _MIX
        value ^= value >> np.uint64(29)
    keys = np.sort(doc << np.uint64(64 - _DOC_BITS) | value >> np.uint64(_DOC_BITS))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    bounds = np.searchsorted(keys >> np.uint64(64 - _DOC_BITS), np.arange(len(texts) + 1, dtype=np.uint64))
    return keys << np.uint64(_DOC_BITS), bounds


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``HASHES`` minimum hashes of each non-empty set, as rows."""
    filled = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((HASHES, len(filled)), np.uint32)
    # Blocks that stay in the processor's cache.
    groups = np.searchsorted(filled, np.arange(0, len(sets), 1 << 15))
    for a, b in zip(groups, [*groups[1:], len(filled)]):
        if a == b:
            continue
        stop = filled[b] if b < len(filled) else len(sets)
        part, at = sets[filled[a]:stop], filled[a:b] - filled[a]
        for k in range(HASHES):
            out[k, a:b] = np.minimum.reduceat(((part * _ODD[k]) >> np.uint64(32)).astype(np.uint32), at)
    return out.T


def parities(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The parity bitmap of each set, as rows of ``PARITY_LONGS`` integers."""
    size = np.diff(bounds)
    out = np.zeros((len(size), PARITY_LONGS), np.int64)
    # Blocks bound the memory for counts.
    for at in range(0, len(size), 512):
        part = size[at:at + 512]
        bit = (sets[bounds[at]:bounds[at + len(part)]] >> np.uint64(64 - PARITY_BITS)).astype(np.int64)
        count = np.bincount((np.repeat(np.arange(len(part)), part) << PARITY_BITS) + bit,
                            minlength=len(part) << PARITY_BITS)
        out[at:at + len(part)] = np.packbits((count & 1).astype(np.uint8)).view(np.int64).reshape(-1, PARITY_LONGS)
    return out


def least_matches() -> list[int]:
    """Matching values needed at each decision for a pair to stay a candidate.

    Under a uniform prior, fewer matches leave less than ``MISS_PROBABILITY``
    that the pair's similarity is high enough. Different values still agree in
    four bits once in sixteen times.
    """
    s = (np.arange(4000) + 0.5) / 4000
    p = s + (1 - s) / 16
    needed = []
    for n in (BATCH * batches for batches in DECISIONS):
        for m in range(n + 1):
            log = m * np.log(p) + (n - m) * np.log1p(-p)
            weight = np.exp(log - log.max())
            if weight[s >= SIMILARITY_PERCENT / 100].sum() / weight.sum() >= MISS_PROBABILITY:
                needed.append(m)
                break
    return needed


def mismatches(a: str, b: str, batches: range) -> Column:
    """Signature values that differ in the given batches of two packed signatures.

    A batch is four longs, which hold the first to fourth bit of its 64 values.
    """
    total = F.lit(0)
    for k in batches:
        differ = [F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}")) for i in range(4 * k, 4 * k + 4)]
        total = total + F.bit_count(reduce(Column.bitwiseOR, differ))
    return total


def may_match(a: str, b: str) -> Column:
    """The sequential test over signature batches, ending at the first that rules the pair out."""
    test = F.lit(True)
    for k, needed in zip(DECISIONS, least_matches()):
        test = test & (mismatches(a, b, range(k)) <= k * BATCH - needed)
    return test


def can_be_linked(a: str, b: str) -> Column:
    """False only for pairs whose sets differ in too many shingles to be linked.

    Shingles that both sets have cancel out in the bits where the bitmaps
    differ, so at least as many shingles as those bits are in one set only.
    """
    differ = reduce(Column.__add__, (F.bit_count(F.col(f"{a}.p{k}").bitwiseXOR(F.col(f"{b}.p{k}")))
                                     for k in range(PARITY_LONGS)))
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return (100 + SIMILARITY_PERCENT) * differ <= (100 - SIMILARITY_PERCENT) * sizes


def signed_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One stored row per document with its set's size and digest, signature, parity bitmap, band keys and text."""
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType
    schema = pa.schema([("row", pa.int64()), ("doc_id", to_arrow_type(id_type)), ("n_shingles", pa.int64()),
                        ("digest", pa.binary()), *((f"s{k}", pa.int64()) for k in range(LONGS)),
                        *((f"p{k}", pa.int64()) for k in range(PARITY_LONGS)),
                        ("bands", pa.list_(pa.int64())), ("text", pa.string())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for large in by_bytes(batches, "text", 8 << 20):
            for at in range(0, large.num_rows, 1 << _DOC_BITS):
                batch = large.slice(at, 1 << _DOC_BITS)
                texts = as_text(batch.column("text"))
                sets, bounds = shingle_sets(texts)
                size = np.diff(bounds)
                filled = np.flatnonzero(size)
                minima = signatures(sets, bounds)
                packed = np.zeros((len(size), LONGS), np.uint64)
                for k in range(HASHES):
                    for bit in range(4):
                        value = (minima[:, k] >> np.uint32(bit) & np.uint32(1)).astype(np.uint64)
                        packed[filled, k // BATCH * 4 + bit] |= value << np.uint64(k % BATCH)
                keys = np.zeros((len(filled), BANDS), np.uint64)
                for b in range(BANDS):
                    value = np.full(len(filled), b + 1, np.uint64)
                    for k in range(b * BAND_ROWS, (b + 1) * BAND_ROWS):
                        value = (value ^ minima[:, k]) * _MIX
                        value ^= value >> np.uint64(32)
                    keys[:, b] = value
                digests: list[bytes | None] = [None] * len(size)
                bands: list[np.ndarray] = [np.zeros(0, np.int64)] * len(size)
                for k, i in enumerate(filled):
                    digests[i] = xxhash.xxh3_128_digest(sets[bounds[i]:bounds[i + 1]].tobytes())
                    bands[i] = keys[k].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(size))), batch.column("doc_id"), pa.array(size),
                     pa.array(digests, pa.binary()), *(pa.array(v) for v in packed.T.astype(np.int64)),
                     *(pa.array(v) for v in parities(sets, bounds).T),
                     pa.array(bands, pa.list_(pa.int64())), texts], schema=schema)
                row += len(size)

    return stored(rows.mapInArrow(sign, (
        f"row bigint, doc_id {id_type.simpleString()}, n_shingles bigint, digest binary, "
        + ", ".join([f"s{k} bigint" for k in range(LONGS)] + [f"p{k} bigint" for k in range(PARITY_LONGS)])
        + ", bands array<bigint>, text string")), "signatures")


def compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with how many shingles their full sets share and have in all."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text_b", 4 << 20):
            both = pa.concat_arrays([batch.column("text_a"), batch.column("text_b")]).dictionary_encode()
            codes, n = both.indices.to_numpy(), batch.num_rows
            sets: list[np.ndarray] = []
            for at in range(0, len(both.dictionary), 1 << _DOC_BITS):
                values, bounds = shingle_sets(both.dictionary.slice(at, 1 << _DOC_BITS))
                sets += [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            both_have = np.array([len(np.intersect1d(sets[codes[i]], sets[codes[n + i]], assume_unique=True))
                                  for i in range(n)], np.int64)
            in_all = np.array([len(sets[codes[i]]) + len(sets[codes[n + i]]) for i in range(n)]) - both_have
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(both_have),
                                              pa.array(in_all)], names=["a", "b", "shared", "total"])

    # Only the texts of pairs are shuffled.
    pairs = stored(pairs, "pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    texts = texts.select("row", "text").join(checked_broadcast(paired), "row", "left_semi")
    with_a = pairs.join(texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a bigint, b bigint, shared bigint, total bigint")


def linked(pairs: DataFrame) -> DataFrame:
    """The compared pairs that are similar enough."""
    return pairs.where(100 * F.col("shared") >= SIMILARITY_PERCENT * F.col("total")).select("a", "b")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    Documents are linked at a Jaccard similarity of 0.75 or more of their
    shingle sets; ``component_id`` is the smallest id that links lead to, the
    document's own included. A NULL, empty or blank text has no shingles and
    its own id. Repeated rows give a row each. A NULL id stays NULL in its own
    row and gives no name to a component unless all its ids are NULL. Other
    columns are ignored.
    """
    with keeping_last(docs.sparkSession):
        placed = placed_documents(signed_rows(docs, id_column, text_column))
    names = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def placed_documents(rows: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component`` of every signed row, stored; a component is named by one of its rows."""
    classes = stored(rows.where("digest is not null").groupBy("digest").agg(F.min("row").alias("class")), "classes")
    signed = rows.join(classes.select(F.col("class").alias("row")), "row", "left_semi")
    packed = [f"s{k}" for k in range(LONGS)]
    parity = [f"p{k}" for k in range(PARITY_LONGS)]

    banded = signed.select("row", F.posexplode("bands").alias("place", "band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(banded.join(sizes, "band"), "buckets")
    involved = shared.groupBy("row").agg(F.sum("n").alias("weight"))
    known = stored(rows.select("row", "n_shingles", *packed, *parity, "bands").join(involved, "row"), "candidates")

    def signed_as(name: str) -> DataFrame:
        return known.select(F.col("row").alias(name), F.struct(*packed).alias(f"sign_{name}"))

    # The class with most company in a bucket is its centre; each class keeps its most similar centre.
    centres = (shared.join(known.select("row", "weight"), "row").groupBy("band")
               .agg(F.max_by(F.col("row"), F.struct("weight", "row")).alias("a")))
    first = shared.join(centres, "band").select("a", F.col("row").alias("b")).where("a <> b").distinct()
    close = first.join(signed_as("a"), "a").join(signed_as("b"), "b").where(may_match("sign_a", "sign_b"))
    nearest = close.groupBy("b").agg(
        F.min(F.struct(mismatches("sign_a", "sign_b", range(HASHES // BATCH)).alias("d"), "a"))["a"].alias("a"))
    tested = stored(compared(nearest.select("a", "b"), rows), "tested")
    groups = stored(connected_components(linked(tested)), "groups")

    # What is still apart in a bucket is compared class by class.
    member = shared.join(groups.withColumnRenamed("node", "row"), "row", "left").select(
        "band", "place", "row", F.coalesce("component", "row").alias("component"))
    split = member.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    centre = tested.select(F.col("b").alias("row"), F.col("a").alias("centre"),
                           (1 - F.col("shared") / F.col("total")).alias("distance"))
    apart = (member.join(split.where("low < high").select("band"), "band")
             .join(known.select("row", "bands", F.struct("n_shingles", *packed, *parity).alias("sign")), "row")
             .join(centre, "row", "left"))

    def side(name: str) -> DataFrame:
        return apart.select("band", "place", F.struct(
            "row", "component", "bands", F.coalesce("centre", "row").alias("centre"),
            F.coalesce("distance", F.lit(0.0)).alias("distance")).alias(name), F.col("sign").alias(f"sign_{name}"))

    # Jaccard distances obey the triangle inequality: two classes whose distances to one
    # centre differ by more than the allowed distance cannot be linked.
    far = ((F.col("a.centre") == F.col("b.centre"))
           & (F.abs(F.col("a.distance") - F.col("b.distance")) > 1 - SIMILARITY_PERCENT / 100 + 1e-9))
    done = (F.col("a.centre") == F.col("b.row")) | (F.col("b.centre") == F.col("a.row"))
    # A pair that shares several buckets is taken from the first of them.
    agree = F.zip_with("a.bands", "b.bands", lambda x, y: x == y)
    rest = side("a").join(side("b"), ["band", "place"]).where(
        (F.col("a.row") < F.col("b.row")) & (F.col("a.component") != F.col("b.component")) & ~far & ~done
        & may_match("sign_a", "sign_b") & can_be_linked("sign_a", "sign_b")
        & (F.array_position(agree, True) == F.col("place") + 1))
    later = compared(rest.select(F.col("a.row").alias("a"), F.col("b.row").alias("b")), rows)
    final = connected_components(linked(tested).union(linked(later)))

    member = rows.select("row", "doc_id", "n_shingles", "digest").join(classes, "digest", "left")
    return stored(member.join(final.withColumnRenamed("node", "class"), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class").alias("component")), "components")
