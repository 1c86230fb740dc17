"""Expected rows of classification, the validity split, first arrivals and landing, on made-up publications."""

from __future__ import annotations

import datetime as dt
from eventgate.operators import classify as K
from eventgate.operators.strict import strict_validate

from conftest import BROKER_TIME, envelope, raw_frame, raw_row

NOW = {"availableNow": True}
STORED, NEW, LATER = (f"{digit * 8}-7425-40de-944b-e07fc1f90ae7" for digit in "123")


def publications(spark):
    before = BROKER_TIME - dt.timedelta(seconds=1)
    rows = [
        raw_row(envelope(eventId=STORED), offset=1),
        raw_row(envelope(eventId=STORED.upper(), holderRef="changed"), offset=2),
        raw_row(envelope(eventId=NEW), offset=3),
        raw_row(envelope(eventId=NEW, holderRef="published first"), offset=4, timestamp=before),
        raw_row(envelope(eventId=NEW, holderRef="published first"), offset=5),
        raw_row(envelope(eventId=LATER), offset=6, timestamp=None),
        raw_row(envelope(eventId=LATER, holderRef="has a time"), offset=7, timestamp=before),
        raw_row(envelope(eventVersion=2), offset=8),
        raw_row(None, offset=9),
    ]
    return strict_validate(raw_frame(spark, rows + rows[:4]))


def stored(spark):
    return strict_validate(raw_frame(spark, [raw_row(envelope(eventId=STORED), offset=0)])).select("eventId", "canonical_json")


def test_publications_against_history(spark):
    found = K.history_classify(publications(spark), stored(spark)).collect()
    assert sorted((r.offset, r.eventId, r.history_status) for r in found) == [
        (1, STORED, "repeat"), (2, STORED, "conflict"), (3, NEW, "unseen"), (4, NEW, "unseen"),
        (5, NEW, "unseen"), (7, LATER, "unseen"),
    ]


def test_conflicts_within_a_batch(spark):
    found = K.batch_conflicts(K.classify(publications(spark), stored(spark))).collect()
    # The earlier broker time wins over the lower offset; without a broker time a publication is invalid.
    assert sorted((r.offset, r.eventId, r.winner_offset) for r in found) == [(3, NEW, 4)]


def test_both_branches_of_the_split_cover_the_input(spark):
    valid, invalid = K.validity_split(publications(spark))
    assert sorted(r.offset for r in valid.collect()) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 7]
    assert sorted((r.offset, r.validation_error) for r in invalid.collect()) == [(6, "missing_kafka_timestamp"), (8, "unsupported_event_version"), (9, "invalid_raw_value_type")]
