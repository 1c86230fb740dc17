"""Near-duplicate documents by MinHash, with Bayesian pruning and exact confirmation.

A document is the set of its distinct word shingles. Documents with the same
set form a class, and only one of each class is compared further. Signatures
cut into bands put similar documents into common buckets. Candidate pairs are
then checked a batch of signature places at a time: a pair is dropped as soon
as the posterior probability that it is similar enough falls below
``MISS_PROBABILITY``. What survives is confirmed on the full shingle sets.

Inside a bucket all members are first compared with one hub of its own, which
joins large groups of copies without forming their pairs. Afterwards only
members that are still in different components are paired, those outside the
bucket's largest component with all others, so no link between different groups
is lost.

Texts without words are linked with nothing; texts with fewer words than a
shingle count as one shingle. Ids should be unique; repeated rows get the same
result. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from eventgate.llm.arrays import TextBlock, mix, ngram_hashes, task_batches, text_blocks
from eventgate.llm.components import connected_components
from eventgate.llm.staging import sent_if_few, staged

BANDS = 24
BAND_ROWS = 5
MISS_PROBABILITY = 1e-4
BLOCK_DOCUMENTS = 64
BLOCK_SHINGLES = 1 << 17  # in the sets that are held together, or those of one document where it has more
CHECKED_TOGETHER = 24  # signature places compared before each pruning decision

_PLACES = BANDS * BAND_ROWS
_CHANCE = np.random.default_rng(20240229)
_FACTORS = _CHANCE.integers(1, 1 << 63, _PLACES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _CHANCE.integers(0, 1 << 63, _PLACES, np.uint64)


def shingle_sets(block: TextBlock, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text in the block."""
    block = block.lowered()
    begin, end, text = block.words()
    words = block.hashes(begin, end)
    grams, first = ngram_hashes(words, text, size)
    gram_ranges = np.searchsorted(text[first], np.arange(block.texts + 1))
    word_ranges = np.searchsorted(text, np.arange(block.texts + 1))
    for k in range(block.texts):
        count = word_ranges[k + 1] - word_ranges[k]
        if count >= size:
            yield np.unique(grams[gram_ranges[k] : gram_ranges[k + 1]])
        elif count:
            whole, _ = ngram_hashes(words[word_ranges[k] : word_ranges[k + 1]], np.zeros(count, np.int64), count)
            yield mix(whole + np.uint64(count))
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set, as 32-bit numbers."""
    smallest = np.full(_PLACES, 0xFFFFFFFF, np.uint64)
    for start in range(0, len(shingles), 2048):
        values = (shingles[start : start + 2048, None] * _FACTORS + _SHIFTS) >> np.uint64(32)
        np.minimum(smallest, values.min(axis=0), out=smallest)
    return smallest.astype(np.uint32)


def _sketch(text: Column, size: int) -> Column:
    names = ["n_shingles", "set_a", "set_b", "signature"]
    fields = [StructField(name, LongType()) for name in names[:3]] + [StructField("signature", BinaryType())]

    @F.arrow_udf(StructType(fields))
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in task_batches(batches):
            rows = []
            for block in text_blocks(texts):
                for shingles in shingle_sets(block, size):
                    keys = [int(mix(shingles + np.uint64(salt)).sum().astype(np.int64)) for salt in (1, 2)]
                    rows.append((len(shingles), *keys, signature(shingles).tobytes() if len(shingles) else None))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = [pa.int64()] * 3 + [pa.binary()]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return sketch.asNondeterministic()(text)


def least_matches(compared: int, percent: int) -> int:
    """Fewest equal places among ``compared`` with which a pair may still reach the similarity.

    With a flat prior, the posterior chance of a similarity of at least t after
    m matches of n is the chance of at most m successes in n + 1 trials at t.
    """
    t, chance, matches = percent / 100, 0.0, -1
    while chance < MISS_PROBABILITY:
        matches += 1
        chance += comb(compared + 1, matches) * t**matches * (1 - t) ** (compared + 1 - matches)
    return matches


def _matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, _PLACES)


class Pruning:
    """Sequential check of signature pairs against the similarity wanted."""

    def __init__(self, percent: int):
        self.percent = percent
        self.steps = [(end, least_matches(end, percent)) for end in range(CHECKED_TOGETHER, _PLACES + 1, CHECKED_TOGETHER)]

    def keep(self, left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of rows ``a`` of ``left`` and ``b`` of ``right`` may be similar, as positions in ``a``."""
        alive, matches, done = np.arange(len(a)), np.zeros(len(a), np.int64), 0
        for end, least in self.steps:
            matches = matches + (left[a[alive], done:end] == right[b[alive], done:end]).sum(axis=1)
            alive, matches, done = alive[matches >= least], matches[matches >= least], end
        return alive


def _may_be_similar(percent: int) -> object:
    pruning = Pruning(percent)

    @F.arrow_udf(BooleanType())
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        found, rows = np.zeros(len(a), bool), np.arange(len(a))
        found[pruning.keep(_matrix(a), _matrix(b), rows, rows)] = True
        return pa.array(found)

    return check.asNondeterministic()


class BlockPairs:
    """Pairs between two blocks of documents that are in different components and that their signatures do not rule out."""

    def __init__(self, percent: int):
        self.percent, self.pruning = percent, Pruning(percent)

    def find(self, left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        groups, sizes = ([side.field(name).to_numpy() for side in (left, right)] for name in ("component", "n_shingles"))
        low, high = np.minimum(sizes[0][:, None], sizes[1]), np.maximum(sizes[0][:, None], sizes[1])
        a, b = np.nonzero((groups[0][:, None] != groups[1]) & (100 * low >= self.percent * high))
        kept = self.pruning.keep(_matrix(left.field("signature")), _matrix(right.field("signature")), a, b)
        return a[kept], b[kept]


def _in_likely_pairs(percent: int) -> object:
    """The documents of two blocks that are in any likely pair."""
    pairs = BlockPairs(percent)

    def involved(left: pa.Array, right: pa.Array) -> np.ndarray:
        a, b = pairs.find(left, right)
        return np.unique(np.concatenate([left.field("doc_id").to_numpy()[a], right.field("doc_id").to_numpy()[b]]))

    @F.arrow_udf(ArrayType(LongType()))
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([involved(a.values, b.values) for a, b in zip(left, right, strict=True)], pa.list_(pa.int64()))

    return compare.asNondeterministic()


def _block_links(percent: int) -> object:
    """Links between two blocks, one for each pair of components; the members carry their full sets."""
    pairs = BlockPairs(percent)

    def links(left: pa.Array, right: pa.Array) -> list[dict]:
        sets = [[np.frombuffer(members, np.uint64) for members in side.field("shingles").to_pylist()] for side in (left, right)]
        ids, groups = ([side.field(name).to_pylist() for side in (left, right)] for name in ("doc_id", "component"))
        found = {}
        for a, b in zip(*(rows.tolist() for rows in pairs.find(left, right)), strict=True):
            joined = frozenset((groups[0][a], groups[1][b]))
            if joined not in found and _similar(sets[0][a], sets[1][b], percent):
                found[joined] = {"a": ids[0][a], "b": ids[1][b]}
        return list(found.values())

    @F.arrow_udf(ArrayType(StructType([StructField("a", LongType()), StructField("b", LongType())])))
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        found = [links(a.values, b.values) for a, b in zip(left, right, strict=True)]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return compare.asNondeterministic()


def _full_set(size: int) -> object:
    @F.arrow_udf(BinaryType())
    def full_set(texts: pa.Array) -> pa.Array:
        return pa.array([shingles.tobytes() for block in text_blocks(texts) for shingles in shingle_sets(block, size)], pa.binary())

    return full_set.asNondeterministic()


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= percent * (len(left) + len(right) - common)


def _are_similar(size: int, percent: int) -> object:
    def sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for block in text_blocks(texts):
            yield from shingle_sets(block, size)

    @F.arrow_udf(BooleanType())
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_similar(left, right, percent) for left, right in zip(sets(a), sets(b), strict=True)], pa.bool_())

    return check.asNondeterministic()


def _side(table: DataFrame, name: str) -> DataFrame:
    return table.select(*[F.col(column).alias(name if column == "doc_id" else f"{column}_{name}") for column in table.columns])


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``-``b`` that their signatures do not rule out."""
    candidates = pairs.join(_side(sketches, "a"), "a").join(_side(sketches, "b"), "b")
    # Sets whose sizes differ too much cannot be similar.
    near = candidates.filter(F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent)
    return near.filter(_may_be_similar(percent)("signature_a", "signature_b")).select("a", "b")


def _confirmed(likely: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs whose full sets are similar enough."""
    likely = staged(likely, "likely")
    involved = staged(likely.select(F.col("a").alias("doc_id")).union(likely.select(F.col("b").alias("doc_id"))).distinct(), "involved")
    needed = staged(texts.join(sent_if_few(involved), "doc_id", "left_semi"), "texts")
    both = likely.join(_side(needed, "a"), "a").join(_side(needed, "b"), "b")
    return staged(both.filter(_are_similar(size, percent)("text_a", "text_b")).select("a", "b"), "similar")


def _met(members: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of blocks of a bucket: members outside its main component, and all members."""

    def in_blocks(rows: DataFrame, name: str, size: str, shingles: str) -> DataFrame:
        blocks = F.ceil(F.col(size) / BLOCK_DOCUMENTS + F.col(shingles) / BLOCK_SHINGLES)
        numbered = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
        gathered = F.collect_list(F.struct("doc_id", "component", "n_shingles", "signature", *extra)).alias(name)
        return numbered.groupBy("bucket", "block").agg(gathered).drop("block")

    apart = in_blocks(members.filter("component <> main"), "apart", "n_apart", "shingles_apart")
    return apart.join(in_blocks(members, "others", "n", "shingles_total"), "bucket")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their sets' intersection is at least ``percent`` of
    the union; a component is named by its smallest id, the document that is kept.
    """
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    sketches = staged(texts.select("doc_id", _sketch(F.col("text"), size).alias("s")).select("doc_id", "s.*"), "sketches")
    with_words = sketches.filter("n_shingles > 0")
    classes = staged(with_words.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")), "classes")
    firsts = staged(
        with_words.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "n_shingles", "signature"), "firsts"
    )
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, F.substring(F.col("signature"), band * (4 * BAND_ROWS) + 1, F.lit(4 * BAND_ROWS))),
    )
    members = firsts.select("doc_id", "n_shingles", F.explode(bands).alias("bucket"))
    # Each bucket has a hub of its own, so that members of a large group meet many different ones.
    hub = F.min(F.struct(F.xxhash64("doc_id", "bucket").alias("order"), "doc_id")).doc_id
    buckets = staged(members.groupBy("bucket").agg(hub.alias("hub"), F.count("*").alias("n")).filter("n > 1"), "buckets")
    pair = [F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")]
    near_hub = members.join(buckets, "bucket").filter("doc_id <> hub").select(*pair).distinct()
    links = _confirmed(_likely(near_hub, firsts, percent), texts, size, percent)
    components = staged(connected_components(links), "components")

    # Members that their bucket's hub did not draw into its component still have to meet the others.
    crowded = members.join(buckets.filter("n > 2"), "bucket")
    placed = crowded.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    # Of two members in different components, one is outside the bucket's largest; only those few are compared with all.
    shares = placed.groupBy("bucket", "component").agg(F.count("*").alias("share"), F.sum("n_shingles").alias("shingles"))
    largest = shares.groupBy("bucket").agg(
        F.max(F.struct("share", "component", "shingles")).alias("largest"), F.sum("share").alias("total"), F.sum("shingles").alias("shingles_total")
    )
    mixed = largest.select(
        "bucket", F.col("largest.component").alias("main"), (F.col("total") - F.col("largest.share")).alias("n_apart"),
        "shingles_total", (F.col("shingles_total") - F.col("largest.shingles")).alias("shingles_apart"),
    )
    mixed = staged(mixed.filter("n_apart > 0"), "mixed")
    still_open = staged(placed.filter("doc_id <> hub").join(mixed, "bucket").join(firsts.drop("n_shingles"), "doc_id"), "open")
    likely = _met(still_open).select(F.explode(_in_likely_pairs(percent)("apart", "others")).alias("doc_id")).distinct()
    likely = staged(likely, "likely")
    sets = staged(texts.join(sent_if_few(likely), "doc_id", "left_semi").select("doc_id", _full_set(size)("text").alias("shingles")), "sets")
    met = _met(still_open.join(sets, "doc_id"), ("shingles",))
    more = staged(met.select(F.explode(_block_links(percent)("apart", "others")).alias("pair")).select("pair.*").distinct(), "more")
    if not more.isEmpty():
        components = staged(connected_components(links.union(more)), "components")

    named = classes.join(components.withColumnRenamed("node", "first"), "first", "left")
    named = staged(named.select("set_a", "set_b", F.coalesce("component", "first").alias("component_id")), "named")
    found = with_words.join(named, ["set_a", "set_b"]).select("doc_id", "n_shingles", "component_id")
    alone = sketches.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that a near-duplicate with a smaller id stands for."""
    dropped = near_duplicates(docs, doc_id, text).filter("NOT kept").select(F.col("doc_id").alias("dropped")).distinct()
    dropped = sent_if_few(staged(dropped, "dropped"))
    return docs.join(dropped, docs[f"`{doc_id}`"] == dropped["dropped"], "left_anti")  # documents may have a column of that name too
