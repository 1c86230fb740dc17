"""Token operators against the tokenizers library; the texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventgate.llm import bpe, packing, tokens

PARTS = ["a", "the", "ING", " ", "  ", "\n", " \n ", "\t", "'s", "...", "22", "É", "日本", "\xa0", "\x1c", "\x85", "　", "\U0001f600", "<|endoftext|>", "́", "\x00", "----"]


def odd_texts(seed):
    chance = random.Random(seed)
    return [None, "", "x" * 5000, " " * 3000] + ["".join(chance.choices(PARTS, k=chance.randint(0, 30))) for _ in range(800)]


def library(name, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    return path, tokenizer, [x.ids for x in tokenizer.encode_batch([text or "" for text in rows], add_special_tokens=False)]


def test_counts_ids_and_decoded_texts_equal_the_library(spark):
    rows = odd_texts(1)
    path, tokenizer, expected = library("byte_bpe_50k.json", rows)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    ids = docs.select("doc_id", tokens.count_tokens(spark, F.col("text"), path).alias("n"), bpe.encode(spark, F.col("text"), path).alias("ids"))
    found = {r.doc_id: r for r in ids.withColumn("decoded", bpe.decode(spark, F.col("ids"), path)).collect()}
    for i, wanted in enumerate(expected):
        assert (found[i].n, found[i].ids) == (len(wanted), wanted)
        assert found[i].decoded == tokenizer.decode(wanted, skip_special_tokens=False)


def test_decoding_null_empty_and_unknown_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    a = Tokenizer.from_file(path).encode("a").ids[0]
    rows = spark.createDataFrame([(1, None), (2, []), (3, [a, -1, 10**9, a])], "k long, ids array<int>").coalesce(1)
    found = rows.select("k", bpe.decode(spark, F.col("ids"), path).alias("text")).orderBy("k").collect()
    assert [row.text for row in found] == ["", "", "aa"]
    assert rows.limit(0).select(bpe.decode(spark, F.col("ids"), path)).collect() == []


def test_pieces_hold_every_id_and_fill_sequences_without_gaps(spark):
    rows = odd_texts(2)
    path, _, expected = library("word_bpe_49k.json", rows)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    limit = 50
    packed = packing.pack(docs.select("doc_id", F.inline(packing.cut_documents(spark, F.col("text"), path, limit))), limit).collect()
    wanted = {}
    for i, ids in enumerate(expected):
        ids = [*ids, packing.END_ID]
        for k, start in enumerate(range(0, len(ids), limit)):
            part = ids[start : start + limit]
            wanted[i, k] = (start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in packed} == wanted
    used = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    total = sum(used.values())
    assert max(used.values()) <= limit and len(used) <= -(-total // limit) + 1


def test_packing_an_empty_table_gives_an_empty_one(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, length long")).count() == 0


def test_crossover_keeps_every_piece_once():
    chance = np.random.default_rng(4)
    lengths = chance.integers(1, 100, 300).tolist()
    first = packing.Packing(lengths, 100, [], list(range(300)))
    second = packing.Packing(lengths, 100, [[k] for k in range(300)], [])
    child = packing.cross(first, second, lengths, 100, chance)
    assert sorted(piece for sequence in child.sequences for piece in sequence) == list(range(300))
    assert max(child.used) <= 100
