"""Duplicate search, archives and the pipeline against brute-force versions; all rows are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventgate.llm import minhash, warc
from eventgate.llm.components import connected_components
from eventgate.llm.embeddings import MultiIndex, near_vectors
from eventgate.llm.minhash import drop_near_duplicates, least_matches, near_duplicates
from eventgate.llm.quality import keep_good_documents


def smallest_reachable(nodes, links):
    name = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def edited(chance, words, changes):
    words = list(words)
    for _ in range(changes):
        words[chance.randrange(len(words))] = f"new{chance.random()}"
    return " ".join(words)


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (3, 2), (200, 200)]
    found = connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long")).collect()
    assert {r.node: r.component for r in found} == smallest_reachable({n for link in links for n in link}, links)


@pytest.mark.parametrize("block_shingles", [minhash.BLOCK_SHINGLES, 150])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block_shingles)  # 150: about one document a block
    chance = random.Random(5)
    rows = [None, "", " ", "two words", "two words", "TWO words", "\x1c"]
    for _ in range(12):
        source = [f"w{chance.randrange(500)}" for _ in range(120)]
        rows += [edited(chance, source, changes) for changes in (0, 0, 1, 2, 4, 6, 9, 20)]
    sets = []
    for text in rows:
        words = (text or "").lower().replace("\x1c", "-").split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    links = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(rows)], "doc_id long, text string, component string")
    found = {r.doc_id: r for r in near_duplicates(docs, size=4).collect()}
    assert {i: r.component_id for i, r in found.items()} == smallest_reachable(range(len(rows)), links)
    assert [found[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    chance = np.random.default_rng(6)
    assert (chance.binomial(24, 0.8, 100_000) < least_matches(24, 80)).mean() < 1e-3


def test_cells_are_visited_in_order_of_distance():
    chance = np.random.default_rng(9)
    points = chance.normal(size=(3000, 8))
    points /= np.linalg.norm(points, axis=1)[:, None]
    index = MultiIndex(points, 12, 0.9)
    assert 1 < index.visited < 144
    first, second = index._halves(points[:200])
    ranked = (first[:, :, None] + second[:, None]).reshape(200, -1).argsort(axis=1)
    assert (index.visits(points[:200]) == ranked[:, : index.visited]).all()
    for point, partner, order in zip(points, points[200:400], ranked, strict=False):
        assert order[index._nearer_cells(point, partner)] == index.visits(partner[None])[0, 0]


def test_vector_links_equal_brute_force(spark):
    chance = np.random.default_rng(7)
    centres = chance.normal(size=(60, 16))
    vectors = [centre + chance.normal(size=16) * spread for centre in centres for spread in (0, 0, 0.02, 0.1, 0.2)]
    rows = [(i, [float(x) for x in v], i // 5 % 3) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.93
    links = [(a, b) for a in range(len(vectors)) for b in range(a) if close[a, b] and rows[a][2] == rows[b][2]]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    assert sum(r.n_links for r in found.values()) >= 0.95 * 2 * len(links)
    assert all(found[i].n_links <= sum(i in link for link in links) for i in range(len(vectors)))
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(1000, 1006), 2000])


def test_archive_round_trip(spark, workdir):
    pages = [(1, "http://a/x y", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "a\r\n\r\nWARC/1.1\r\n\r\n"), (6, "u", "é" * 100_000), (1, "http://a/x y", "same")]
    folder = os.path.join(workdir, "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    captures = {int(r.record_id.split(":")[2]): r for r in warc.assemble_captures(warc.read_records(spark, folder)).collect()}
    texts = {page: (html or "").encode() for page, _, html in pages}
    assert captures.keys() == texts.keys()
    for page, payload in texts.items():
        newest = max(other for other, same in texts.items() if same == payload)
        capture = captures[page]
        assert (capture.record_type, capture.payload_length) == ("response" if page == newest else "revisit", len(payload))
        assert capture.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert bytes(capture.payload) == (payload if page == newest else b"")
        assert capture.refers_to == (None if page == newest else f"<urn:page:{newest}:response>")
        assert capture.request.record_id and capture.metadata.record_id


def test_pipeline_drops_junk_and_copies_and_hides_personal_data(spark):
    chance = random.Random(8)
    clean = [" ".join(f"w{chance.randrange(10**6)}" for _ in range(90)) for _ in range(6)]
    rows = [*clean, clean[0], clean[1] + " end", "junk junk junk " * 50, None, "", clean[2] + " jane@example.com"]
    docs = spark.createDataFrame([(i, text, len(text or "")) for i, text in enumerate(rows)], "doc_id long, text string, n_chars int")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
    assert sorted(r.doc_id for r in docs.collect()) == list(range(6))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select(F.sum("length") > 6 * 90).first()[0]
    assert corpus_pipeline.personal_data_stage(spark, spark.createDataFrame([(1, "a@b.co", 6)], docs.schema), "").first()[:] == (1, "[EMAIL]", 7)


def test_stages_keep_columns_named_like_their_own(spark):
    text = " ".join(f"word{k}" for k in range(80))
    docs = spark.createDataFrame([(1, text, 7, 8), (2, text, 7, 8), (3, "short", 7, 8)], "doc_id long, text string, dropped int, Measures int")
    kept = drop_near_duplicates(keep_good_documents(docs))
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, text, 7, 8)]
