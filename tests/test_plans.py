"""Plan-shaping helpers and size-checked pruning."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from eventgate.operators import classify as K
from eventgate.operators.strict import strict_validate
from eventgate.plans.acceptance import accepted_firsts, batch_history
from eventgate.plans import steps
from eventgate.plans.steps import likely_matches, spread
from eventgate.sources.tables import PARQUET


def test_filters_on_validity_do_not_inline_the_rule_chain(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/publications.parquet")
    plan = strict_validate(raw).filter("valid")._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan) < 50_000


def test_only_small_inputs_are_spread(spark, monkeypatch):
    one_split = spark.read.parquet(f"{data_dir('sf0.001')}/publications.parquet").coalesce(1)
    assert spread(one_split).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(steps, "SPREAD_MAX_BYTES", 10)
    assert spread(one_split) is one_split


def test_history_pruning_gives_the_same_classification(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/publications.parquet")
    history = spark.read.parquet(f"{data_dir('sf0.01')}/accepted_events.parquet")
    validated = strict_validate(raw)
    pruned = batch_history(history, validated)
    unpruned = batch_history(history, validated, max_bytes=0)
    assert unpruned is history
    assert pruned.count() < history.count()

    def outcome(hist):
        disposition = K.publication_disposition(K.classify(validated, hist))
        return sorted(tuple(r) for r in disposition.select("topic", "partition", "offset", "disposition").collect())

    assert outcome(pruned) == outcome(history)
    stored_ids = history.select("eventId")
    batch_ids = validated.filter(F.col("valid")).select("eventId").distinct()
    assert pruned.count() == stored_ids.join(batch_ids, "eventId", "left_semi").count()


def test_rows_are_sorted_out_before_a_join_and_no_match_is_lost(spark, monkeypatch):
    rows = spark.range(20_000).select((F.col("id") % 100).cast("string").alias("name"), "id")
    keys = rows.filter("id % 50 = 0")
    found = likely_matches(rows, keys, ["name", "id"])
    assert found.columns == rows.columns
    assert 400 <= found.count() < 500
    assert found.join(keys, ["name", "id"]).count() == 400
    monkeypatch.setattr(steps, "_KEY_MARKS", 64)  # far more keys than marks
    assert likely_matches(rows, keys, ["name", "id"]).join(keys, ["name", "id"]).count() == 400


def test_records_are_sorted_out_before_they_are_moved_to_their_ids(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/publications.parquet")
    ids = raw.select(*[F.col(name).alias(f"first_{name}") for name in ("topic", "partition", "offset")])
    plan = accepted_firsts(raw, ids)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 2 and "offset" in joins[0] and "_word" in joins[1]


def test_tables_are_compressed_well(spark, workdir):
    PARQUET.append(spark.range(10), f"{workdir}/table")
    assert all(name.endswith(".zstd.parquet") for name in spark.read.parquet(f"{workdir}/table").inputFiles())
