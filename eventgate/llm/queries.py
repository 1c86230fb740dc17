"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

Jobs with a tokenizer read its file from ``tokenizer_dir``, by default the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.llm import bpe, licenses, minhash, packing, pii, quality, search, secrets, tokens, urls, warc
from eventgate.llm.embeddings import near_vectors
from eventgate.llm.staging import ensure_shared_folder
from eventgate.session import scratch_dir

CONTEXT_TOKENS = 512


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with its character span and the share of the template found."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", F.inline(licenses.find_notices(F.col("text"))))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 512 tokens."""
    text = F.coalesce("text", F.lit(""))
    counts = tokens.count_tokens(spark, F.col("text"), _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    counted = _table(spark, data_dir, "documents").select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), counts.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents' pieces and their places in training sequences."""
    pieces = packing.cut_documents(spark, F.col("text"), _tokenizer("word_bpe_49k.json", tokenizer_dir))
    return packing.pack(docs.select("doc_id", F.inline(pieces)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(spark, _table(spark, data_dir, "documents"))


def encoding_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = _tokenizer("byte_bpe_50k.json", tokenizer_dir)
    both = _table(spark, data_dir, "documents").select("doc_id", bpe.round_trip(spark, F.col("text"), tokenizer).alias("both"))
    return both.select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC files and read back, one row per capture."""
    ensure_shared_folder(spark)
    folder = scratch_dir(spark, "archive")
    warc.write_archive(_table(spark, data_dir, "pages"), folder)
    records = warc.read_records(spark, folder)
    stored = F.col("record_type") == "response"
    # Digest and length come from the payload itself where the record holds it.
    checked = records.select(
        "record_type", "record_id", "concurrent_to", "refers_to", "target_uri",
        F.when(stored, warc.base32_sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(F.col("record_type") == "metadata", F.col("payload").cast("string")).alias("fields"),
    )

    def page_of(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).cast("long")

    return warc.assemble_captures(checked).select(
        F.regexp_extract("metadata.fields", r"page-id: (-?\d+)", 1).cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page_of("refers_to")).alias("refers_to"),
        "target_uri",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts of plain identifiers, their digest, and all spans."""
    found = _table(spark, data_dir, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    plain = F.filter("found", lambda span: ~span.disguised)

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start.cast("string"), span.end.cast("string"))), ",")

    return found.select(
        "doc_id",
        *map(count, pii.KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.93 and more within a label."""
    return near_vectors(_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = _table(spark, data_dir, "pages").select("page_id", urls.url_host(F.col("url")).alias("host"), urls.url_path(F.col("url")).alias("path"))
    return pages.select("*", urls.judge_url(F.col("host"), F.col("path")).alias("judged")).select("page_id", "host", "path", "judged.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents that share 80 % of their four-word shingles."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), size=4)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    judged = _table(spark, data_dir, "documents").select("doc_id", quality.repetition(F.col("text")).alias("m"))
    return judged.select(
        "doc_id", "m.*", quality.basic_failure(F.col("m")).alias("base_failed"), quality.quality_verdict(F.col("m")).alias("kept")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of those with a known form, their digest, and all spans with random strings."""

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    return secrets.find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count, secrets.KINDS),
        F.sha2(secrets.spans_text(F.col("plain")), 256).alias("base_sha256"),
        secrets.spans_text(F.array_sort(F.concat("plain", secrets.RANDOM))).alias("spans"),
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
