"""Valid JSON stays valid whatever its size."""

from __future__ import annotations

import json

import pytest

from conftest import envelope, raw_frame, raw_row
from eventgate.operators.strict import strict_validate

REJECTED = {"eventType": "RESERVATION_REJECTED"}


def with_extra(text: str) -> str:
    """A made-up event whose extra field holds the given JSON text."""
    return json.dumps(envelope())[:-1] + f', "extra": {text}}}'


def test_an_oversized_count_keeps_its_own_reason(spark):
    event = json.dumps(envelope(**REJECTED, payload={"reason": "INSUFFICIENT_AVAILABILITY", "requestedUnits": 1, "availableUnits": -1}))
    raw = raw_frame(spark, [raw_row(event.replace('"availableUnits": -1', '"availableUnits": -' + "9" * 1500))])
    assert strict_validate(raw).select("validation_error").first()[0] == "available_units_out_of_range"


@pytest.mark.parametrize("text", [with_extra("NaN"), with_extra("'a'"), with_extra("1") + " {}", with_extra("[1,]")])
def test_other_notations_stay_invalid(spark, text):
    assert strict_validate(raw_frame(spark, [raw_row(text)])).select("validation_error").first()[0] == "invalid_json"
