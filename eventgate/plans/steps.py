"""Plan-shaping helpers.

Validation builds many columns in stacked projections. When a later filter
tests one of those columns (``valid``, a reason), Catalyst pushes the
predicate down through the projections and substitutes every alias, so the
whole rule chain is inlined into the filter and evaluated again, with the
expression tree growing at each stage. ``evaluated`` ends such a chain with a
one-element ``inline``: the projection's row is emitted as one struct, and a
filter on its fields can only run after it. ``inline`` has code generation
support, so the step stays inside the surrounding whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.session import scratch_dir

SPREAD_MAX_BYTES = 128 << 20
# Keys are broadcast up to this size, counting their text and a fixed part for each row.
BROADCAST_MAX_BYTES = 32 << 20
_ROW_BYTES = 64
# Marks for the keys of a join; more keys than this only let more rows through.
_KEY_MARKS = 1 << 25


def evaluated(df: DataFrame) -> DataFrame:
    """``df`` with the same columns, computed once before any later filter on them."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def estimated_bytes(df: DataFrame) -> int:
    """The plan's estimate of the size of ``df``; starts no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame) -> DataFrame:
    """Spread a small batch over the session's cores before CPU-bound per-row work.

    Validation costs far more per row than reading, and a small table may come
    as one split. An input estimated above ``SPREAD_MAX_BYTES`` arrives in many
    splits and is left as it is, so no large table is shuffled for this; so are
    streams. The estimate comes from the plan and starts no job.
    """
    if df.isStreaming:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if estimated_bytes(df) <= SPREAD_MAX_BYTES else df


def broadcast_if_small(keys: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, distinct: bool = False) -> DataFrame | None:
    """``keys`` marked for broadcast, or None when their measured size is over the limit.

    With ``distinct``, each key is sent once; repeats count when measuring, which then needs no shuffle.
    """
    text = F.concat_ws("", *[F.col(f"`{c}`").cast("string") for c in keys.columns])
    size = keys.agg(F.sum(F.octet_length(text) + _ROW_BYTES)).first()[0] or 0
    return F.broadcast(keys.distinct() if distinct else keys) if size <= max_bytes else None


def likely_matches(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows whose columns ``on`` may equal those of a row in ``keys``: all that do, and some others.

    To be joined with ``keys`` afterwards, so that the join moves few rows in vain. Each
    key sets one bit, chosen by its hash, in a bitmap of fixed size; only that is broadcast.
    """
    mark = F.pmod(F.xxhash64(*on), F.lit(_KEY_MARKS))
    word, bit = F.shiftright("_mark", 6), F.expr("shiftleft(1L, cast(_mark & 63 AS int))")
    words = keys.select(mark.alias("_mark")).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.withColumn("_mark", mark).join(F.broadcast(words), word == F.col("_word"))
    return marked.filter(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns)


def stage_table(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to ``folder`` and read back; compressed well, as ids and JSON take much room."""
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint location and read back, for work that several branches use."""
    return stage_table(df, scratch_dir(df.sparkSession, name))


def sliced(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` staged in slices of similar size, numbered in the column ``slice``.

    Each slice holds an unbroken stretch of the rows in ``order``. Work on
    neighbouring rows can then be done slice by slice and joined at the edges,
    so that a key with most of the rows does not end up in one task.
    """
    return staged(df.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), name)
