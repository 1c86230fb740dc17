from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from eventgate import contract as C
from eventgate.session import REQUIRED_CONF, configure

UTC = dt.timezone.utc
BROKER_TIME = dt.datetime(2026, 9, 20, 12, 0, 0, tzinfo=UTC)
RESOURCE = "0f8fad5b-d9cb-469f-a165-70867728950e"
EVENT = "7c9e6679-7425-40de-944b-e07fc1f90ae7"
HOLD = "3b241101-e2bb-4255-8caf-4136c566a962"


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("eventgate-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventgate-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="eventgate-case-")


def envelope(**changes):
    """A valid hold-created envelope (made up for the tests) with fields replaced or removed."""
    event = {
        "eventId": EVENT,
        "eventType": "RESERVATION_HOLD_CREATED",
        "eventVersion": 1,
        "occurredAt": "2026-09-20T12:00:00Z",
        "resourceId": RESOURCE,
        "holderRef": "customer-42",
        "payload": {"holdId": HOLD, "expiresAt": "2026-09-20T12:15:00Z"},
    }
    for name, value in changes.items():
        if value is _DROP:
            event.pop(name, None)
        else:
            event[name] = value
    return event


class _Drop:
    pass


_DROP = _Drop()
DROP = _DROP


def raw_row(value, *, key=RESOURCE, offset=41, timestamp=BROKER_TIME, topic="reservation.events.v1", partition=2):
    text = value if (value is None or isinstance(value, str)) else json.dumps(value)
    return (key, text, topic, partition, offset, timestamp)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, C.RAW_SCHEMA)
