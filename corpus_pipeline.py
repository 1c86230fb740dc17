"""Documents to training sequences, in four stages.

Each stage takes (spark, docs, data_dir) and returns the table that the next
one works on: documents with their own columns, and packed pieces at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.llm.minhash import drop_near_duplicates
from eventgate.llm.pii import redact
from eventgate.llm.quality import keep_good_documents
from eventgate.llm.queries import pack_documents
from eventgate.llm.staging import staged


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return keep_good_documents(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def personal_data_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind, and their length counted anew."""
    redacted = redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents placed in training sequences."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("personal data", personal_data_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each result written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
