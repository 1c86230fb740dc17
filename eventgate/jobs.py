"""Batch jobs over a folder of tables, one function per job.

Each function takes a session and the folder holding the tables
(``publications``, ``broker_records``, ``accepted_events``,
``quarantined_events``, one Parquet file or folder each) and returns a lazy
DataFrame. They are thin compositions of the operators in
``eventgate.operators``; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate import contract as C
from eventgate.operators import checks, classify, inventory, lenient, metrics, sequences, surges
from eventgate.operators.strict import parsed_publications, strict_validate
from eventgate.plans.acceptance import accepted_firsts, deciding_ids, full_replay, short_rows
from eventgate.plans.steps import staged
from eventgate.session import configure, scratch_dir
from eventgate.sources import raw as raw_sources
from eventgate.sources.tables import history_scan as scan_history


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def publications(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "publications").select(*C.RAW_COLUMNS)


def accepted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "accepted_events").select(*C.ACCEPTED_COLUMNS)


def quarantine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "quarantined_events").select(*C.QUARANTINE_COLUMNS)


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated once and classified against history; the tables that several steps read are staged."""
    validated = staged(strict_validate(publications(spark, data_dir)), "validated")
    return classify.classify(validated, accepted_history(spark, data_dir), keep=lambda reference: staged(reference, "reference"))


# ------------------------------------------------------------ raw records


def raw_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records cast to the six raw text columns."""
    return raw_sources.raw_projection(table(spark, data_dir, "broker_records"))


def raw_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with their extracted eventId, ordered by partition and offset."""
    return raw_sources.raw_inspect(publications(spark, data_dir))


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """eventId and canonical content of every accepted event."""
    configure(spark)
    return scan_history(spark, f"{data_dir.rstrip('/')}/accepted_events.parquet")


def landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker offsets between the landed records that never reached the raw table."""
    return sequences.landing_gaps(publications(spark, data_dir))


def field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON field that producers send, with its types and dates."""
    return inventory.field_inventory(publications(spark, data_dir))


# ------------------------------------------------------------ strict checks


def json_object_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.json_object_check(publications(spark, data_dir))


def envelope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.envelope_check(publications(spark, data_dir))


def uuid_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.uuid_normalize(publications(spark, data_dir))


def utc_instant_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.utc_instant_normalize(publications(spark, data_dir))


def key_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.key_consistency_check(publications(spark, data_dir))


def future_skew_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.future_skew_check(publications(spark, data_dir))


def nonblank_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.nonblank_check(publications(spark, data_dir))


def payload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.payload_check(publications(spark, data_dir))


def integer_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.integer_range_check(publications(spark, data_dir))


def canonical_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.canonical_content(publications(spark, data_dir))


def non_object_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows for every stored row whose value is text but not a JSON object (repeats kept)."""
    parsed = parsed_publications(publications(spark, data_dir))
    rejected = parsed.filter(F.col("_json_reason").isin("invalid_json", "json_not_object"))
    return classify.quarantine_shape(rejected, F.col("_json_reason"), F.lit(None).cast("string"))


def strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with typed columns and canonical content, or its first failing reason."""
    return strict_validate(publications(spark, data_dir))


def validity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct publication labelled with the branch it is routed to."""
    branch = F.when(F.col("valid"), "valid").otherwise("invalid").alias("branch")
    branches = strict_validate(publications(spark, data_dir)).select(*C.COORDINATES, branch, "validation_error")
    return checks.distinct_publications(branches)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly invalid raw rows shaped as quarantine records (repeats kept)."""
    _, invalid = classify.validity_split(strict_validate(publications(spark, data_dir)))
    return classify.quarantine_shape(invalid, F.col("validation_error"), F.lit(None).cast("string"))


def accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly valid raw rows projected to the accepted-table columns (repeats kept)."""
    valid, _ = classify.validity_split(strict_validate(publications(spark, data_dir)))
    return classify.accepted_rows(valid)


# ------------------------------------------------------------ classification


def history_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.history_classify(strict_validate(publications(spark, data_dir)), accepted_history(spark, data_dir))


def first_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.first_publication(strict_validate(publications(spark, data_dir)))


def batch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.batch_conflicts(_classified(spark, data_dir))


def publication_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.publication_disposition(_classified(spark, data_dir))


def disposition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.disposition_counts(classify.publication_disposition(_classified(spark, data_dir)))


def quarantine_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.quarantine_union(_classified(spark, data_dir))


def dedup_by_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.dedup_by_coordinates(classify.quarantine_union(_classified(spark, data_dir)))


def conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.conflict_report(_classified(spark, data_dir))


def republication_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.republication_profile(
        strict_validate(publications(spark, data_dir)), accepted_history(spark, data_dir)
    )


def accepted_after_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted table after one acceptance batch of all publications: history plus new winners."""
    batch, history = publications(spark, data_dir), accepted_history(spark, data_dir)
    ids = staged(deciding_ids(staged(short_rows(batch), "records"), history), "ids")
    return history.unionByName(accepted_firsts(batch, ids.filter(F.col("unseen"))))


def quarantine_after_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table after one acceptance batch: stored rows plus new keys."""
    stored = quarantine_history(spark, data_dir)
    added = classify.new_quarantine(_classified(spark, data_dir)).join(
        stored.select("quarantine_key"), "quarantine_key", "left_anti"
    )
    return stored.unionByName(added.select(*C.QUARANTINE_COLUMNS))


def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows and distinct conflicting event ids per reason, after acceptance."""
    final = quarantine_after_batch(spark, data_dir)
    return final.groupBy("quarantine_reason").agg(
        F.count(F.lit(1)).cast("long").alias("publications"),
        F.countDistinct("eventId").cast("long").alias("event_ids"),
    )


def accepted_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact window counts and distinct holders of the accepted table after acceptance."""
    return metrics.accepted_window_metrics(accepted_after_batch(spark, data_dir))


def full_replay_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild accepted events and quarantine from all publications into new tables.

    The new tables go to fresh folders under the shared checkpoint location;
    the accepted table is returned (its quarantine sits beside it).
    """
    folder = scratch_dir(spark, "full-replay")
    full_replay(publications(spark, data_dir), f"{folder}/accepted", f"{folder}/quarantine")
    return spark.read.schema(C.ACCEPTED_SCHEMA).parquet(f"{folder}/accepted")


def shortage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each resource was sold out, after acceptance."""
    return sequences.shortage_periods(accepted_after_batch(spark, data_dir))


def hold_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each hold began and where it stands, after acceptance."""
    return sequences.hold_lifecycle(accepted_after_batch(spark, data_dir))


def demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows in which a resource was requested far more often than usual, after acceptance."""
    return surges.demand_surges(accepted_after_batch(spark, data_dir))


# ------------------------------------------------------------ lenient metrics path


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that the window metrics would lose at each watermark delay."""
    return sequences.watermark_delay_losses(lenient.lenient_validate(publications(spark, data_dir)))


def lenient_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenient.lenient_parse_columns(lenient.lenient_parse(publications(spark, data_dir)))


def lenient_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenient.lenient_validate(publications(spark, data_dir))


def lenient_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.lenient_reason_counts(lenient.lenient_validate(publications(spark, data_dir)))


def dedup_by_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.dedup_by_event_id(lenient.lenient_validate(publications(spark, data_dir)))


def window_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.window_event_counts(lenient.lenient_validate(publications(spark, data_dir)))


def window_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.window_distinct_users(lenient.lenient_validate(publications(spark, data_dir)))
