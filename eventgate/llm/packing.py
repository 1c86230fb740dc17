"""Packing documents into as few training sequences of a fixed length as possible.

``cut_documents`` tokenizes each text, ends it with an end-of-document id and
cuts only what is longer than a sequence. ``pack`` then places the pieces with
a grouping genetic algorithm: pieces are spread by hash over cells of bounded
size, and for each cell several islands breed packings. A crossover injects
whole well-filled sequences of one parent into the other, drops the sequences
that hold the same pieces twice, and puts the displaced pieces where they fit
best. Between epochs each island also receives its neighbour's best packing,
and the best packing of all islands is kept. A cell that reaches the least
possible number of sequences stops at once.

NULL and empty texts become a piece that holds the end id alone. The input may
have any further columns; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from eventgate.llm.arrays import task_batches
from eventgate.llm.staging import staged
from eventgate.llm.tokens import LONG_PIECE, text_groups, tokenizer_text

SEQUENCE_TOKENS = 4096
END_ID = 1
CELL_PIECES = 16_000
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 30
POPULATION = 4
# Kept by every Python worker, so that executors with several workers stay small.
REMEMBERED_WORDS = 400_000
GROUP_LETTERS = 2 << 20  # texts cut into words together
ENCODED_TOGETHER = 5_000  # words

_ODD_SPACE = re.compile("[\x1c-\x1f]")  # white space to Python, but not to tokenizers
_WORDS = re.compile("[^\t-\r \x85\xa0  -     　]+")


class WordTokenizer:
    """Token ids of texts whose tokenizer drops white space, so that each distinct word needs encoding only once."""

    def __init__(self, definition: str):
        # Spark runs a task on each core already. The library reads this setting from the environment only.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text, as the bytes of little-endian 32-bit integers."""
        cut = [_WORDS.findall(text) if _ODD_SPACE.search(text) else text.split() for text in texts]
        new = list(set().union(*cut).difference(self.words))
        room = REMEMBERED_WORDS - len(self.words)
        for start in range(0, len(new), ENCODED_TOGETHER):
            some = new[start : start + ENCODED_TOGETHER]
            self.words.update(zip(some, [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)], strict=True))
        ids = [b"".join(map(self.words.__getitem__, words)) for words in cut]
        for k, word in enumerate(new):
            if k >= room or len(word) > LONG_PIECE:
                del self.words[word]
        return ids


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


_PIECE = StructType(
    [
        StructField("piece", IntegerType()),
        StructField("start", LongType()),
        StructField("length", LongType()),
        StructField("ids_crc32", LongType()),
    ]
)


def cut_documents(spark: SparkSession, text: Column, tokenizer_file: str, limit: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> Column:
    """An array of each document's pieces: number, first token, length and CRC-32 of the ids."""
    definition = spark.sparkContext.broadcast(tokenizer_text(tokenizer_file))
    end = np.array([end_id], np.uint32).tobytes()

    @F.arrow_udf(ArrayType(_PIECE, False))
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(definition.value)
        for texts in task_batches(batches):
            rows, ends = [], [0]
            for ids in chain.from_iterable(map(tokenizer.encode, text_groups(texts, GROUP_LETTERS))):
                for k, begin in enumerate(range(0, len(ids) + 4, 4 * limit)):
                    part = (ids[begin : begin + 4 * limit] + end)[: 4 * limit]
                    rows.append((k, begin // 4, len(part) // 4, zlib.crc32(part)))
                ends.append(len(rows))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            values = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _PIECE.names)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return cut.asNondeterministic()(text)


class Packing:
    """Pieces in sequences; ``sequences`` holds lists of piece numbers."""

    def __init__(self, lengths: list[int], limit: int, sequences: list[list[int]], rest: list[int]):
        """Keep the sequences and put the rest, longest first, where the least room stays."""
        self.sequences = [list(sequence) for sequence in sequences]
        used = [sum(lengths[piece] for piece in sequence) for sequence in self.sequences]
        room = sorted((limit - tokens, k) for k, tokens in enumerate(used) if tokens < limit)
        for piece in sorted(rest, key=lambda piece: -lengths[piece]):
            at = bisect_left(room, (lengths[piece], -1))
            if at < len(room):
                k = room.pop(at)[1]
            else:
                k = len(used)
                used.append(0)
                self.sequences.append([])
            self.sequences[k].append(piece)
            used[k] += lengths[piece]
            if used[k] < limit:
                insort(room, (limit - used[k], k))
        self.used = used
        # Fewer sequences first; among equals, full ones beside nearly empty ones leave more to gain.
        self.cost = (len(used), -sum((tokens / limit) ** 2 for tokens in used))

    def places(self) -> np.ndarray:
        """The sequence of each piece."""
        place = np.empty(sum(map(len, self.sequences)), np.int32)
        for k, sequence in enumerate(self.sequences):
            place[sequence] = k
        return place


def cross(giver: Packing, taker: Packing, lengths: list[int], limit: int, chance: np.random.Generator) -> Packing:
    """Inject well-filled sequences of ``giver`` into ``taker``."""
    order = np.argsort([-tokens for tokens in giver.used], kind="stable")
    share = max(1, len(order) // 2)
    picked = chance.choice(order[:share], max(1, share // 2), replace=False)
    injected = [giver.sequences[k] for k in picked]
    inside = {piece for sequence in injected for piece in sequence}
    kept, displaced = [], []
    worst = min(taker.used)
    for sequence, tokens in zip(taker.sequences, taker.used, strict=True):
        if tokens > worst and inside.isdisjoint(sequence):
            kept.append(sequence)
        else:
            displaced += [piece for piece in sequence if piece not in inside]
    return Packing(lengths, limit, injected + kept, displaced)


def evolve(lengths: list[int], limit: int, elites: list[np.ndarray], seed: int) -> Packing:
    """Best packing after one epoch on one island, starting from the given elites."""
    least = -(-sum(lengths) // limit)
    chance = np.random.default_rng(seed)
    population = []
    for places in elites:
        sequences = [[] for _ in range(int(places.max()) + 1)]
        for piece, place in enumerate(places.tolist()):
            sequences[place].append(piece)
        population.append(Packing(lengths, limit, sequences, []))
    if not population:
        population.append(Packing(lengths, limit, [], list(range(len(lengths)))))
    while len(population) < POPULATION and min(p.cost for p in population)[0] > least:
        loose = chance.permutation(len(lengths)).tolist()
        half = len(loose) // 2
        start = Packing(lengths, limit, [], loose[:half])
        population.append(Packing(lengths, limit, start.sequences, loose[half:]))
    for _ in range(GENERATIONS):
        population.sort(key=lambda packing: packing.cost)
        if population[0].cost[0] <= least:
            break
        giver, taker = chance.choice(len(population), 2, replace=False)
        child = cross(population[giver], population[taker], lengths, limit, chance)
        if child.cost < population[-1].cost:
            population[-1] = child
    return min(population, key=lambda packing: packing.cost)


_ELITE = StructType([StructField("sequences", IntegerType()), StructField("places", ArrayType(IntegerType()))])


def _epoch(limit: int) -> object:
    @F.arrow_udf(_ELITE)
    def run(lengths: pa.Array, elites: pa.Array, seeds: pa.Array) -> pa.Array:
        found = []
        for row, elite, seed in zip(lengths, elites, seeds, strict=True):
            best = evolve(row.as_py(), limit, [np.array(places) for places in elite.as_py()], seed.as_py())
            found.append({"sequences": len(best.used), "places": best.places()})
        return pa.array(found, pa.struct([("sequences", pa.int32()), ("places", pa.list_(pa.int32()))]))

    return run.asNondeterministic()


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each piece with the sequence it belongs to and its place there.

    ``pieces`` needs a ``length`` of 1 to ``limit``; the result adds
    ``sequence_id`` and ``offset`` and keeps every other column.
    """
    pieces = staged(pieces, "pieces")
    cells = -(-pieces.count() // CELL_PIECES) or 1
    row = F.struct(*[F.col(f"`{name}`") for name in pieces.columns])
    spread = pieces.select(row.alias("row"), F.pmod(F.xxhash64(row), F.lit(cells)).alias("cell"))
    grouped = staged(spread.groupBy("cell").agg(F.collect_list("row").alias("rows")), "cells")
    evolved = grouped.select("cell", F.col("rows.length").alias("lengths"), F.array().cast("array<array<int>>").alias("elites"))
    epoch = _epoch(limit)
    for number in range(EPOCHS):
        own = F.col("island")
        neighbour = F.pmod(own + 1, F.lit(ISLANDS))
        received = F.when(F.size("elites") > 0, F.array(F.col("elites")[own], F.col("elites")[neighbour])).otherwise(F.col("elites"))
        islands = evolved.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))).repartition("cell", "island")
        best = islands.select("cell", "island", "lengths", epoch("lengths", received, F.xxhash64("cell", "island", F.lit(number)).bitwiseAND((1 << 62) - 1)).alias("best"))
        evolved = staged(
            best.groupBy("cell").agg(
                F.first("lengths").alias("lengths"),
                F.transform(F.array_sort(F.collect_list(F.struct("island", "best"))), lambda x: x.best.places).alias("elites"),
                F.min(F.struct("best.sequences", "best.places")).alias("winner"),
            ),
            "elites",
        )
    placed = grouped.join(evolved.select("cell", F.col("winner.places").alias("places")), "cell").select(
        "cell", F.explode(F.arrays_zip("rows", "places")).alias("x")
    )
    key = F.col("cell") * (1 << 32) + F.col("x.places")
    rows = placed.select(key.alias("sequence_id"), F.col("x.rows").alias("row"))
    ordered = rows.groupBy("sequence_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    before = F.aggregate(F.slice("rows", 1, F.col("at")), F.lit(0).cast("long"), lambda total, x: total + x.length)
    return (
        ordered.select("sequence_id", "rows", F.posexplode("rows").alias("at", "row"))
        .select("row.*", "sequence_id", before.alias("offset"))
    )
