"""Small text rules shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: ASCII tab to carriage return,
# the separators U+001C to U+001F, space, NEL, no-break space and the Unicode
# space and line/paragraph separator characters.
_BLANK = (
    r"\A[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]*\z"
)

# The control characters that Spark's JSON writer escapes with upper-case hex
# digits, where the canonical form uses lower-case ones.
_UPPER_HEX_CONTROLS = ("000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F")


def is_blank(text: Column) -> Column:
    """True for the empty string or one made only of Unicode white space."""
    return text.rlike(_BLANK)


def coordinate_key(topic: Column, partition: Column, offset: Column) -> Column:
    """``topic:partition:offset``, the identity of one publication.

    Unlike ``concat_ws`` this yields NULL, never a shortened key, when a
    coordinate is missing.
    """
    return F.concat(topic, F.lit(":"), partition.cast("string"), F.lit(":"), offset.cast("string"))


def lower_control_escapes(json_text: Column) -> Column:
    """Rewrite ``\\u001F``-style escapes to lower-case hex, skipping escaped backslashes."""
    fixed = json_text
    for code in _UPPER_HEX_CONTROLS:
        fixed = F.regexp_replace(
            fixed, rf"(?<!\\)((?:\\\\)*)\\u{code}", rf"$1\\u{code.lower()}"
        )
    return F.when(json_text.contains("\\u00"), fixed).otherwise(json_text)
