"""Classification of strictly validated publications against accepted history.

Each publication gets one of four dispositions:

* ``invalid``  - it fails strict validation (reason: the first failing rule);
* ``accepted`` - it is valid, its event id is not in history, and it is the
  id's first valid publication by broker time (NULL first), then topic,
  partition and offset;
* ``repeat``   - it is valid and its canonical content equals the stored
  content, or, for an unseen id, the winner's content;
* ``conflict`` - it is valid and its content differs from the stored or the
  winning content (reason ``conflicting_event_id``).

Plan shape. Winners come from a grouped ``min`` over an ordering struct, so
hot ids are pre-aggregated on the map side before the shuffle. Winners and
stored contents form one reference table with one row per id, and all rows
are joined to it once, on a routing key (the id, or a never-matching
coordinate key for invalid rows). When the caller stages that table
(``keep``), both join sides are plain shuffles and adaptive execution can
split a hot id. De-duplication by coordinates happens on the output columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate import contract as C
from eventgate.functions.text import coordinate_key

_COORDS = list(C.COORDINATES)

CLASSIFIED_EXTRA = (
    "disposition",
    "quarantine_reason",
    "against",
    "reference_json",
    "winner_topic",
    "winner_partition",
    "winner_offset",
    "winner_timestamp",
    "_route",
)


def history_ids(history: DataFrame) -> DataFrame:
    """The two history columns classification needs, under names that cannot clash."""
    return history.select(
        F.col("eventId").alias("_h_eventId"), F.col("canonical_json").alias("_stored_json")
    )


def _order_key() -> Column:
    """Ascending publication order: NULL broker time first, then topic, partition, offset."""
    return F.struct(
        F.col("timestamp").isNotNull().alias("has_ts"),
        F.col("timestamp").alias("timestamp"),
        F.col("topic").alias("topic"),
        F.col("partition").alias("partition"),
        F.col("offset").alias("offset"),
        F.col("canonical_json").alias("canonical_json"),
    )


def first_publications(valid: DataFrame) -> DataFrame:
    """One row per event id with its first valid publication (coordinates, time, content)."""
    winners = valid.groupBy("eventId").agg(F.min(_order_key()).alias("_w"))
    return winners.select(
        F.col("eventId").alias("_w_eventId"),
        F.col("_w.topic").alias("winner_topic"),
        F.col("_w.partition").alias("winner_partition"),
        F.col("_w.offset").alias("winner_offset"),
        F.col("_w.timestamp").alias("winner_timestamp"),
        F.col("_w.canonical_json").alias("_winner_json"),
    )


def content_digest(canonical_json: Column) -> Column:
    """Half of the content's SHA-256: 16 bytes that stand for the text where it is only compared."""
    return F.unhex(F.substring(F.sha2(canonical_json, 256), 1, 32))


def first_or_disputed(valid: DataFrame, history: DataFrame) -> DataFrame:
    """Event ids that matter for the tables: unseen ones, and ``disputed`` ones with more than one content.

    Both inputs hold digests as ``canonical_json``. Each id comes with its first
    publication and, in ``content``, what its publications are compared with:
    the stored content or else the first one. Ids whose publications all
    repeat stored content are left out.
    """
    ids = valid.groupBy("eventId").agg(
        F.min(_order_key()).alias("first"), F.min("canonical_json").alias("lowest"), F.max("canonical_json").alias("highest")
    )
    stored = history_ids(history)
    content = F.coalesce(F.col("_stored_json"), F.col("first.canonical_json"))
    return (
        ids.join(stored, ids["eventId"] == stored["_h_eventId"], "left")
        .select(
            "eventId",
            *[F.col(f"first.{name}").alias(f"first_{name}") for name in _COORDS],
            F.col("_stored_json").isNull().alias("unseen"),
            content.alias("content"),
            ((F.col("lowest") != content) | (F.col("highest") != content)).alias("disputed"),
        )
        .filter(F.col("unseen") | F.col("disputed"))
    )


def conflicting(valid: DataFrame, disputed: DataFrame) -> DataFrame:
    """Coordinates and id of each publication that differs from the ``content`` of its disputed id."""
    is_first = F.col("unseen")
    for name in _COORDS:
        is_first = is_first & (F.col(name) == F.col(f"first_{name}"))
    joined = valid.join(disputed, "eventId")
    return joined.filter((F.col("canonical_json") != F.col("content")) & ~is_first).select(*_COORDS, "eventId")


def classify(
    validated: DataFrame, history: DataFrame | None, keep: Callable[[DataFrame], DataFrame] = lambda reference: reference
) -> DataFrame:
    """Every stored row of ``validated`` with its disposition and the content it was compared with.

    ``validated`` is the output of :func:`eventgate.operators.strict.strict_validate`;
    ``history`` holds at least ``eventId`` and ``canonical_json`` (or is None for
    no history). Output: the validated columns plus :data:`CLASSIFIED_EXTRA`,
    whose last column, ``_route``, is the internal routing key.

    ``keep`` may stage the reference table. All rows go through one shuffle on a routing key: the canonical id for a
    valid row, and for an invalid row (which has no id) a key made from its
    coordinates that matches nothing. Invalid rows are therefore spread
    evenly instead of meeting on one NULL key, and the validated input is
    read by two branches only (the winners and the rows themselves).
    """
    routed = validated.withColumn(
        "_route",
        F.coalesce(
            F.col("eventId"),
            F.concat(F.lit("~"), coordinate_key(F.col("topic"), F.col("partition"), F.col("offset"))),
        ),
    )
    reference = first_publications(validated.filter(F.col("valid")))
    if history is not None:
        stored = history_ids(history)
        reference = reference.join(stored, reference["_w_eventId"] == stored["_h_eventId"], "left").drop("_h_eventId")
    else:
        reference = reference.withColumn("_stored_json", F.lit(None).cast("string"))
    reference = keep(reference)
    joined = routed.join(reference, routed["_route"] == reference["_w_eventId"], "left")

    valid = F.col("valid")
    in_history = valid & F.col("_stored_json").isNotNull()
    is_winner = (
        (F.col("topic") == F.col("winner_topic"))
        & (F.col("partition") == F.col("winner_partition"))
        & (F.col("offset") == F.col("winner_offset"))
    )
    disposition = (
        F.when(~valid, F.lit(C.INVALID))
        .when(in_history & (F.col("canonical_json") == F.col("_stored_json")), F.lit(C.REPEAT))
        .when(in_history, F.lit(C.CONFLICT))
        .when(is_winner, F.lit(C.ACCEPTED))
        .when(F.col("canonical_json") == F.col("_winner_json"), F.lit(C.REPEAT))
        .otherwise(F.lit(C.CONFLICT))
    )
    staged = joined.select("*", disposition.alias("disposition"))
    is_valid_row = F.col("disposition") != C.INVALID
    return staged.select(
        *validated.columns,
        "disposition",
        F.when(~is_valid_row, F.col("validation_error"))
        .when(F.col("disposition") == C.CONFLICT, F.lit(C.CONFLICT_REASON))
        .alias("quarantine_reason"),
        F.when(is_valid_row & F.col("_stored_json").isNotNull(), F.lit("history"))
        .when(is_valid_row, F.lit("batch"))
        .alias("against"),
        F.when(is_valid_row, F.coalesce(F.col("_stored_json"), F.col("_winner_json"))).alias("reference_json"),
        *[F.when(is_valid_row, F.col(c)).alias(c) for c in ("winner_topic", "winner_partition", "winner_offset", "winner_timestamp")],
        "_route",
    )


def accepted_rows(valid: DataFrame) -> DataFrame:
    """The 18 accepted-table columns: typed values plus the source key and coordinates."""
    return valid.select(*C.ACCEPTED_COLUMNS)


def newly_accepted(classified: DataFrame) -> DataFrame:
    """One accepted row per unseen valid event id: its winning publication.

    Only whole-row copies of a winner share its coordinates, so this removes
    repeats of one record. It de-duplicates on the coordinates, not on the
    event id, which would stop Spark from splitting a hot id in the join before.
    """
    accepted = classified.filter(F.col("disposition") == C.ACCEPTED).dropDuplicates(_COORDS)
    return accepted_rows(accepted)


def quarantine_shape(rows: DataFrame, reason: Column, event_id: Column) -> DataFrame:
    """Raw evidence plus ``eventId``, the coordinate key and the reason.

    A row without coordinates fails the job: its key would be NULL, and the
    key-based dedup and insert would then merge or repeat such evidence
    silently.
    """
    key = coordinate_key(F.col("topic"), F.col("partition"), F.col("offset"))
    return rows.select(
        *[F.col(c) for c in C.RAW_COLUMNS],
        event_id.alias("eventId"),
        F.coalesce(key, F.raise_error(F.lit("publication without topic, partition or offset")).cast("string"))
        .alias("quarantine_key"),
        reason.alias("quarantine_reason"),
    )


def quarantine_union(classified: DataFrame) -> DataFrame:
    """Invalid rows and both kinds of conflict as quarantine rows (repeats not yet removed)."""
    rejects = classified.filter(F.col("disposition").isin(C.INVALID, C.CONFLICT))
    event_id = F.when(F.col("disposition") == C.CONFLICT, F.col("eventId"))
    return quarantine_shape(rejects, F.col("quarantine_reason"), event_id)


def dedup_by_coordinates(quarantine: DataFrame) -> DataFrame:
    """One quarantine row per publication: a record landed twice is quarantined once."""
    return quarantine.dropDuplicates(["quarantine_key"])


def new_quarantine(classified: DataFrame) -> DataFrame:
    return dedup_by_coordinates(quarantine_union(classified))


def publication_disposition(classified: DataFrame) -> DataFrame:
    """One row per distinct publication: canonical id, disposition and reason."""
    narrow = classified.select(
        *_COORDS,
        F.when(F.col("valid"), F.col("eventId")).alias("eventId"),
        "disposition",
        F.col("quarantine_reason").alias("reason"),
    )
    return narrow.dropDuplicates(_COORDS)


def disposition_counts(disposition: DataFrame) -> DataFrame:
    """Publications per disposition, with a zero row for an outcome that did not occur."""
    counted = disposition.groupBy("disposition").agg(F.count(F.lit(1)).alias("publications"))
    outcomes = disposition.sparkSession.createDataFrame([(d,) for d in C.DISPOSITIONS], "disposition string")
    return (
        outcomes.join(F.broadcast(counted), "disposition", "left")
        .select("disposition", F.coalesce(F.col("publications"), F.lit(0)).cast("long").alias("publications"))
    )


def history_classify(validated: DataFrame, history: DataFrame) -> DataFrame:
    """Valid publications against history: ``unseen``, ``repeat`` of stored content, or ``conflict``."""
    valid = validated.filter(F.col("valid")).select(*_COORDS, "eventId", "canonical_json")
    stored = history_ids(history)
    joined = valid.join(stored, valid["eventId"] == stored["_h_eventId"], "left")
    status = (
        F.when(F.col("_h_eventId").isNull(), F.lit("unseen"))
        .when(F.col("canonical_json") == F.col("_stored_json"), F.lit("repeat"))
        .otherwise(F.lit("conflict"))
    )
    return joined.select(*_COORDS, "eventId", status.alias("history_status")).dropDuplicates(_COORDS)


def first_publication(validated: DataFrame) -> DataFrame:
    """Each canonical event id with the coordinates and broker time of its first valid publication."""
    winners = first_publications(validated.filter(F.col("valid")))
    return winners.select(
        F.col("_w_eventId").alias("eventId"),
        F.col("winner_topic").alias("topic"),
        F.col("winner_partition").alias("partition"),
        F.col("winner_offset").alias("offset"),
        F.col("winner_timestamp").alias("timestamp"),
    )


def batch_conflicts(classified: DataFrame) -> DataFrame:
    """Unseen valid publications whose content differs from their id's winner."""
    conflicts = classified.filter((F.col("disposition") == C.CONFLICT) & (F.col("against") == "batch"))
    return conflicts.select(
        *_COORDS, "eventId", "winner_topic", "winner_partition", "winner_offset"
    ).dropDuplicates(_COORDS)


def conflict_report(classified: DataFrame) -> DataFrame:
    """Each conflicting publication with the stored or winning content it contradicts."""
    conflicts = classified.filter(F.col("disposition") == C.CONFLICT)
    return conflicts.select(
        coordinate_key(F.col("topic"), F.col("partition"), F.col("offset")).alias("quarantine_key"),
        "eventId",
        "against",
        "reference_json",
        "canonical_json",
    ).dropDuplicates(["quarantine_key"])


def republication_profile(validated: DataFrame, history: DataFrame) -> DataFrame:
    """Per valid event id: publications, distinct contents, whether stored, first and last broker time.

    Both aggregations pre-aggregate on the map side, so an id published very
    many times does not land whole in one task before it is reduced.
    """
    per_publication = (
        validated.filter(F.col("valid"))
        .groupBy("eventId", *_COORDS)
        .agg(F.first("canonical_json").alias("canonical_json"), F.first("timestamp").alias("timestamp"))
    )
    profile = per_publication.groupBy("eventId").agg(
        F.count(F.lit(1)).alias("publications"),
        F.countDistinct("canonical_json").alias("contents"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    stored = history.select(F.col("eventId").alias("_h_eventId"))
    joined = profile.join(stored, profile["eventId"] == stored["_h_eventId"], "left")
    return joined.select(
        "eventId",
        F.col("publications").cast("long"),
        F.col("contents").cast("long"),
        F.col("_h_eventId").isNotNull().alias("in_history"),
        "first_timestamp",
        "last_timestamp",
    )


def validity_split(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid and the invalid branch of one validation (validate once, filter twice)."""
    return validated.filter(F.col("valid")), validated.filter(~F.col("valid"))
