"""Secret scans; every credential here is made up for the tests."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import functions as F

from eventgate.llm.secrets import find_secrets, plain_secrets, randomness, running_totals

ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_plain_secrets_equal_the_patterns(spark):
    chance = random.Random(6)
    parts = ["token", "Password", "api_key", "APIKEY", "=", ":", " ", '"', "'", "abc", "abcdef", "AKIA", "AKIA" + "A7" * 8, "0f" * 12, "é", "😀", "\n", "."]
    rows = [None, "", "token=abcdef1 " * 30_000, "f" * 300_000] + ["".join(chance.choices(parts, k=chance.randint(0, 14))) for _ in range(2000)]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(8)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in frame.select("doc_id", plain_secrets(F.col("text")).alias("spans")).collect()}
    assert found == {k: spans(text) for k, text in enumerate(rows)}


def test_random_strings_are_told_from_names_and_counts(spark):
    chance = random.Random(7)
    keys = ["".join(chance.choices(letters, k=40)) for letters in (string.ascii_letters + string.digits + "+/", string.digits + "ABCDEF") for _ in range(30)]
    ordinary = [
        "internationalizationframework", "getHttpRequestHandlerFactoryBean", "usr/local/share/python3/site-packages", "MAX_CONNECTION_POOL_SIZE_BYTES",
        "abcdefghijklmnopqrstuvwxyz0123456789", "AAAAAAAAAAAAAAAAAAAAAAAAAAAA1", "Ab1" * 50, "2024-10-12_report_final_version2", "8f14e45f-ceea-467f-a8f5-5a1a7f0c6b9d",
    ]
    rows = [f"é my key {key}, see" for key in keys] + [f"see {name} there" for name in ordinary * 40] + ["", None, f"token={keys[0]}"]
    frame = spark.createDataFrame([(k, text, "x") for k, text in enumerate(rows)], "doc_id long, text string, candidates string").repartition(4)
    found = {r.doc_id: [rows[r.doc_id][s.start : s.end] for s in r.random] for r in find_secrets(frame).collect()}
    assert found == {k: [keys[k]] if k < len(keys) else [] for k in range(len(rows))}
    assert find_secrets(frame.limit(0)).count() == 0
    assert spark.createDataFrame([("Ab1" * 50,)], "v string").select(randomness(F.col("v"))).first()[0] is None


def test_running_totals(spark):
    rows = [[], [5], list(range(10)), [1] * 1000]
    found = spark.createDataFrame([(row,) for row in rows], "v array<int>").select("v", running_totals(F.col("v")).alias("sums")).collect()
    assert all(r.sums == [sum(r.v[: k + 1]) for k in range(len(r.v))] for r in found)
