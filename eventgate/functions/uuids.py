"""UUID validation and canonical text as column expressions.

A UUID is exactly 32 ASCII hex digits in either case, after removing an
optional pair of braces or a lower-case ``urn:uuid:`` prefix and any hyphens.
There is no version check. The canonical form is lower-case 8-4-4-4-12.

Only plain string functions are used (no regex), in two steps so callers can
stage them: :func:`uuid_digits` unwraps and lower-cases the candidate digits,
:func:`format_uuid` checks and formats them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_URN_PREFIX = "urn:uuid:"


def uuid_digits(text: Column) -> Column:
    """Lower-cased candidate digits: the unwrapped text without hyphens (not yet checked)."""
    length = F.length(text)
    body = (
        F.when(text.startswith(_URN_PREFIX), text.substr(F.lit(len(_URN_PREFIX) + 1), length))
        .when(
            (length >= 2) & text.startswith("{") & text.endswith("}"),
            text.substr(F.lit(2), length - F.lit(2)),
        )
        .otherwise(text)
    )
    return F.lower(F.replace(body, F.lit("-"), F.lit("")))


def format_uuid(digits: Column) -> Column:
    """Canonical text from :func:`uuid_digits`, or NULL when they are not 32 hex digits."""
    # unhex yields NULL as soon as one character is not a hex digit.
    is_hex32 = (F.length(digits) == 32) & F.unhex(digits).isNotNull()
    return F.when(
        is_hex32,
        F.concat_ws(
            "-",
            F.substring(digits, 1, 8),
            F.substring(digits, 9, 4),
            F.substring(digits, 13, 4),
            F.substring(digits, 17, 4),
            F.substring(digits, 21, 12),
        ),
    )


def canonical_uuid(text: Column) -> Column:
    """Canonical UUID text, or NULL when ``text`` is NULL or not a UUID (unstaged form)."""
    return format_uuid(uuid_digits(text))
