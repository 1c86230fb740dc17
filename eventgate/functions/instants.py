"""UTC instants with up to nine fraction digits, as column expressions.

An instant is ``YYYY-MM-DDTHH:MM:SS``, an optional fraction of 1 to 9 ASCII
digits, then ``Z`` or ``+HH:MM``/``-HH:MM``. Checks run in this order:

1. not a JSON string: ``invalid_<field>_type``;
2. that shape with no zone: ``<field>_not_utc`` (even for an impossible date);
3. any other shape, an impossible date, time or offset, or year 0000:
   ``invalid_<field>``;
4. a non-zero offset: ``<field>_not_utc`` (``+00:00`` and ``-00:00`` pass).

A valid instant gives the timestamp truncated to microseconds, the remaining
0-999 nanoseconds, and canonical text ending in ``Z`` with no fraction for
whole seconds, six digits when exact at microseconds and nine otherwise.
Dates are parsed with an explicit zone, so results do not depend on the
session time zone.

Cost: one anchored regex decides the shape; prefix, fraction and zone are then
cut by position. The zone-less test runs only for text of the wrong shape.
The work comes in three steps meant for consecutive projections, so that each
is computed once per row and later steps only read columns:
:func:`is_zoned` (the regex), :func:`instant_parts` (pieces and date parse)
and :func:`instant_from_parts` (reason, timestamp, canonical text).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ZONED = rf"\A{_DATE_TIME}(?:\.[0-9]{{1,9}})?(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})\z"
_ZONELESS = rf"\A{_DATE_TIME}(?:\.[0-9]{{1,9}})?\z"
_UTC_ZONES = ("Z", "+00:00", "-00:00")
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


@dataclass(frozen=True)
class Instant:
    """Column expressions describing one instant field.

    ``ts``, ``nanos`` and ``canonical`` are meaningful only where ``reason`` is
    NULL; :meth:`masked` returns them NULL elsewhere.
    """

    reason: Column
    ts: Column
    nanos: Column
    canonical: Column

    def masked(self) -> "Instant":
        ok = self.reason.isNull()
        return Instant(self.reason, F.when(ok, self.ts), F.when(ok, self.nanos), F.when(ok, self.canonical))


def is_zoned(text: Column) -> Column:
    """True for text of the full instant shape with a zone (date not yet checked)."""
    return text.rlike(_ZONED)


def instant_parts(text: Column, zoned: Column) -> Column:
    """Struct of shape test, prefix, fraction digits, zone and whole-second instant.

    ``zoned`` is :func:`is_zoned` of ``text``, ideally a column staged before.
    """
    zone_length = F.when(text.endswith("Z"), F.lit(1)).otherwise(F.lit(6))
    length = F.length(text)
    fraction_length = length - zone_length - F.lit(20)
    prefix = F.substring(text, 1, 19)
    return F.struct(
        zoned.alias("zoned"),
        F.when(zoned, prefix).alias("prefix"),
        F.when(zoned & (fraction_length > 0), text.substr(F.lit(21), fraction_length))
        .when(zoned, F.lit(""))
        .alias("fraction"),
        F.when(zoned, text.substr(length - zone_length + F.lit(1), zone_length)).alias("zone"),
        F.when(zoned, F.try_to_timestamp(F.concat(prefix, F.lit("Z")), F.lit(_PARSE_FORMAT))).alias("seconds"),
    )


def instant_from_parts(text: Column, parts: Column, is_string: Column, reason_stem: str) -> Instant:
    """Reason, timestamp, nanoseconds and canonical text from the staged ``parts``.

    ``is_string`` tells whether the JSON value was a string; ``reason_stem`` is
    the snake-case field name used in reasons, such as ``occurred_at``.
    """
    zoned, prefix, fraction, zone, seconds = (
        parts["zoned"], parts["prefix"], parts["fraction"], parts["zone"], parts["seconds"]
    )
    offset_hours = F.substring(zone, 2, 2).try_cast("int")
    offset_minutes = F.substring(zone, 5, 2).try_cast("int")
    possible = (
        seconds.isNotNull()
        & ~prefix.startswith("0000")
        & ((zone == "Z") | ((offset_hours <= 23) & (offset_minutes <= 59)))
    )
    reason = (
        F.when(~is_string, F.lit(f"invalid_{reason_stem}_type"))
        .when(~zoned & text.rlike(_ZONELESS), F.lit(f"{reason_stem}_not_utc"))
        .when(~zoned | ~possible, F.lit(f"invalid_{reason_stem}"))
        .when(~zone.isin(*_UTC_ZONES), F.lit(f"{reason_stem}_not_utc"))
    )
    nine = F.rpad(fraction, 9, "0")
    micros = F.substring(nine, 1, 6).cast("long")
    nanos = F.substring(nine, 7, 3).cast("int")
    ts = F.timestamp_micros(F.unix_micros(seconds) + micros)
    canonical = F.concat(
        prefix,
        F.when(nanos != 0, F.concat(F.lit("."), nine))
        .when(micros != 0, F.concat(F.lit("."), F.substring(nine, 1, 6)))
        .otherwise(F.lit("")),
        F.lit("Z"),
    )
    return Instant(reason=reason, ts=ts, nanos=nanos, canonical=canonical)


def parse_instant(text: Column, is_string: Column, reason_stem: str) -> Instant:
    """All steps in one expression, values masked, for small inputs where staging does not matter."""
    return instant_from_parts(text, instant_parts(text, is_zoned(text)), is_string, reason_stem).masked()
