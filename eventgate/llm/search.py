"""Ranked lexical search: the best documents for each of a set of queries, by exact scores.

Terms are runs of ASCII letters and digits and of all other characters beyond
ASCII, with only A to Z lower-cased. A term that stands ``tf`` times in a document
gives it ``weight * saturation``: the weight falls with the number of documents that
hold the term, and the saturation rises with ``tf`` and falls with the
document's length. A score adds these impacts over a query's terms, repeats included.

The search reads the texts once and keeps each document's counts of query terms.
Their Arrow batches are the shards of the index. Each shard sorts its lists of
postings by impact and reads them from the top, without random access: what
has been read of a document is the lower bound of its score, and each list
that has not shown it yet may add at most its next impact. Documents whose
upper bound is below the tenth-best lower bound are left alone from then on. Reading goes on until
no open document can gain anything, so that members, ties and scores are exact.
The shards' best documents are then merged.

Queries are worked on in blocks of bounded size. A query that is NULL or has no
term gets no rows; documents without text match nothing and do not count.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from eventgate.llm.staging import staged

BEST = 10
# Queries are collected and sent to the executors in blocks of so many bytes of text.
BLOCK_BYTES = 8 << 20
FIRST_READ = 64

_SAME_OR_SPACE = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()
_COUNTED = StructType(
    [StructField("n", LongType()), StructField("terms", ArrayType(IntegerType(), False)), StructField("counts", ArrayType(IntegerType(), False))]
)


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_SAME_OR_SPACE).split()


@dataclass(frozen=True)
class Queries:
    """A block of queries: a number for each distinct term, and each query's terms with their repeats."""

    vocabulary: dict[bytes, int]
    terms: list[list[tuple[int, int]]]

    @classmethod
    def from_texts(cls, texts: list[str]) -> Queries:
        vocabulary: dict[bytes, int] = {}
        counted = [Counter(terms_of(text.encode())) for text in texts]
        return cls(vocabulary, [[(vocabulary.setdefault(term, len(vocabulary)), n) for term, n in terms.items()] for terms in counted])


def _blocks(queries: DataFrame, key: str, text: str) -> Iterator[list]:
    block, size = [], 0
    for row in queries.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).toLocalIterator():
        block.append(row)
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def impacts(tf: np.ndarray, n: np.ndarray, weights: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """Integer impact of a term that stands ``tf`` times among the ``n`` terms of a document."""
    length = 25 + (75 * n * documents) // all_terms
    return weights * ((1_000_000_000 * tf) // (1000 * tf + 8 * length))


class Shard:
    """Postings of some documents, each term's list in order of falling impact."""

    def __init__(self, terms: np.ndarray, rows: np.ndarray, impact: np.ndarray, size: int, vocabulary: int):
        order = np.lexsort((-impact, terms))
        self.rows, self.impact, self.size = rows[order], impact[order], size
        self.starts = np.searchsorted(terms[order], np.arange(vocabulary + 1))

    def best(self, query: list[tuple[int, int]], ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the ``most`` best documents, ties by ascending id, and their scores."""
        lists = [(self.rows[a:b], self.impact[a:b] * n) for a, b, n in ((self.starts[t], self.starts[t + 1], n) for t, n in query) if b > a]
        lower = np.zeros(self.size, np.int64)
        open_rows = np.ones(self.size, bool)
        done, depth, longest = 0, FIRST_READ, max((len(rows) for rows, _ in lists), default=0)
        while done < longest:
            ahead = 0  # what a document that no list has shown yet may still reach
            shown = np.zeros(self.size, np.int64)
            for rows, impact in lists:
                read = rows[done:depth]
                wanted = open_rows[read]
                lower[read[wanted]] += impact[done:depth][wanted]
                if depth < len(rows):
                    ahead += impact[depth]
                    shown[rows[:depth]] += impact[depth]
            done, depth = depth, depth * 4
            least = np.partition(lower, -most)[-most] if self.size > most else 0
            upper = lower + (ahead - shown)
            open_rows &= (upper >= least) & (upper > 0)
            if not (upper > lower)[open_rows].any():
                break
        found = np.flatnonzero(open_rows & (lower > 0))
        found = found[np.lexsort((ids[found], -lower[found]))][:most]
        return found, lower[found]


def _count_terms(queries: object) -> object:
    @F.arrow_udf(_COUNTED)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = queries.value.vocabulary.get
        for texts in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in texts.cast(pa.binary()):
                words = terms_of(text.as_py() or b"")
                known = Counter(map(number, words))
                known.pop(None, None)
                lengths.append(len(words))
                terms.extend(known)
                counts.extend(known.values())
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (terms, counts)]
            yield pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), *lists], _COUNTED.names)

    return count.asNondeterministic()


def _search_block(docs: DataFrame, key: str, text: str, block: list, queries: DataFrame, query_key: str, most: int) -> DataFrame:
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(Queries.from_texts([row.text for row in block]))
    counted = staged(docs.select(F.col(key).alias("id"), _count_terms(sent)(F.col(text)).alias("c")).select("id", "c.*").filter("n > 0"), "terms")
    documents, all_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = np.zeros(len(sent.value.vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    keys = [row.key for row in block]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n, terms, tf = (batch.column(name) for name in ("id", "n", "terms", "counts"))
            numbers = ids.to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy(zero_copy_only=False))
            flat = terms.flatten().to_numpy(zero_copy_only=False)
            impact = impacts(tf.flatten().to_numpy(zero_copy_only=False).astype(np.int64), n.to_numpy(zero_copy_only=False)[rows], weights[flat], documents, all_terms)
            shard = Shard(flat, rows, impact, len(batch), len(weights))
            for item, query in enumerate(sent.value.terms):
                found, scores = shard.best(query, numbers, most)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), pa.int32()), ids.take(pa.array(found)), pa.array(scores)], ["item", "doc", "score"])

    schema = StructType([StructField("item", IntegerType()), StructField("doc", counted.schema["id"].dataType), StructField("score", LongType())])
    found = counted.filter(F.size("terms") > 0).mapInArrow(search, schema)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    best = found.withColumn("rank", place).filter(F.col("rank") <= most)
    names = spark.createDataFrame(list(enumerate(keys)), StructType([StructField("item", IntegerType()), StructField("key", queries.schema[query_key].dataType)]))
    return best.join(F.broadcast(names), "item").select(F.col("key").alias(query_key), "rank", F.col("doc").alias(key), "score")


def search(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", query_id: str = "item_id", text: str = "text", most: int = BEST) -> DataFrame:
    """The ``most`` best documents of each query: its id, the rank from 1, the document's id and score."""
    found = [_search_block(docs, doc_id, text, block, queries, query_id, most) for block in _blocks(queries, query_id, text)]
    columns = [
        StructField(query_id, queries.schema[query_id].dataType), StructField("rank", IntegerType()),
        StructField(doc_id, docs.schema[doc_id].dataType), StructField("score", LongType()),
    ]
    return reduce(DataFrame.unionByName, found, docs.sparkSession.createDataFrame([], StructType(columns)))
