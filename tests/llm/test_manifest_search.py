"""The Merkle manifest and ranked search against plain versions; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from eventgate.llm import search
from eventgate.llm.merkle import folded, manifest, path_digest, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_top(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0]


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def proven(frame):
    leaf = row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    return manifest(frame, F.col("source"), F.col("doc_id"), leaf, [F.col("doc_id"), F.col("tree"), F.col("path").alias("place")])


def test_every_leaf_leads_to_the_one_root(spark):
    """Groups of 1 to 300 rows, among them the NULL and the empty name, repeated rows and a row without id."""
    sizes = {None: 17, "": 1, "a": 300, "é": 16, "b": 33, "z" * 50: 2}
    rows = [(k, source, None if k % 7 == 0 else f"text é {k}") for source, n in sizes.items() for k in range(n)]
    rows += [(5, "a", "again"), (5, "a", "again"), (None, "a", "no id")]
    random.Random(4).shuffle(rows)
    # Columns named like the operator's own.
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], "doc_id long, source string, text string, tree string, path string").repartition(5)
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha("".join(map(field, row)))))
    tops = {source: tree_top([leaf for *_, leaf in sorted(leaves)]) for source, leaves in groups.items()}
    root = tree_top([tops[source] for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode()))])
    found = proven(frame).select("*", folded(F.col("leaf"), F.col("path")).alias("folded"), folded(F.lit(sha("other")), F.col("path")).alias("forged")).collect()
    assert sorted(r.leaf for r in found) == sorted(leaf for leaves in groups.values() for *_, leaf in leaves)
    assert {(r.subroot, r.root, r.tree, r.place) for r in found} == {(top, root, "x", "y") for top in tops.values()}
    assert all(r.folded == root != r.forged for r in found)


def test_small_tables_have_short_paths(spark):
    rows = spark.createDataFrame([(1, "a", "x", None, None)], "doc_id long, source string, text string, tree string, path string")
    only = proven(rows).select("leaf", "root", "path", path_digest(F.col("path")).alias("proof")).first()
    assert (only.root, only.path, only.proof) == (only.leaf, [], sha(""))
    assert proven(rows.limit(0)).count() == 0


def ranked(docs, queries, most):
    """Scores of all documents for each query, by their definition."""
    def counted(text):
        return Counter("".join(c.lower() if c.isascii() else c for c in term) for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))

    terms = {key: counted(text) for key, text in docs}
    lengths = {key: sum(words.values()) for key, words in terms.items() if words}
    n, total = len(lengths), sum(lengths.values())
    holding = Counter(term for words in terms.values() for term in words)
    best = []
    for query, text in queries:
        scores = []
        for key, length in lengths.items():
            m = 25 + 75 * length * n // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1))) * (1000000000 * terms[key][term] // (1000 * terms[key][term] + 8 * m))
                for term, times in counted(text).items() if terms[key][term]
            )
            if score > 0:
                scores.append((-score, key))
        best += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:most], 1)]
    return sorted(best)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    chance = random.Random(5)
    words = ["the", "The", "é", "É", "x1", "naïve", "of", "a-b", "c_d", *[f"w{k}" for k in range(60)]]
    docs = [" ".join(chance.choices(words, weights=range(len(words), 0, -1), k=chance.randint(1, 80))) for _ in range(900)]
    docs = list(enumerate([None, "", "?! --", "the " * 20_000, *docs, *docs[:30]]))
    queries = [(3, "the of the w1 w2"), (1, "É w59 unknown"), (2, None), (5, "..."), (4, docs[10][1]), (6, "the")]
    frame = spark.createDataFrame([(*row, 1, "x") for row in docs], "doc_id long, text string, n int, terms string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    expected = ranked(docs, queries, 10)
    assert sorted(tuple(r) for r in search.search(frame, asked).collect()) == expected
    monkeypatch.setattr(search, "BLOCK_BYTES", 10)  # several blocks of queries
    assert sorted(tuple(r) for r in search.search(frame, asked).collect()) == expected


def test_search_of_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.limit(0), queries).count() == search.search(docs, queries.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search.search(docs, queries).collect()] in ([(1, 1, 1)], [])
