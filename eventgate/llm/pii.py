"""Personal data in plain or disguised form: e-mail and IP addresses, card and phone numbers.

Plain identifiers are found by pattern in the text as it stands. Then
look-alike letters, characters without width, spelled-out digits and "at" and "dot"
in words or character references are rewritten to what they stand for, with a map from each rewritten place back to
the source, and the same patterns run again. What only appears after rewriting
is added, as a span of the source text, unless it lies within a plain span. One
that reaches beyond a plain span stands beside it: of an address that is disguised
in part, the plain patterns may find only the rest.

Spans count characters, the end excluded. NULL and empty texts have no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from eventgate.llm.arrays import task_batches

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = StructType(
    [
        StructField("kind", StringType(), False),
        StructField("start", IntegerType(), False),
        StructField("end", IntegerType(), False),
        StructField("disguised", BooleanType(), False),
    ]
)

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic, Greek and typographic characters that look like the ASCII character below them; the last are spaces of other widths.
_LOOK_ALIKES = str.maketrans(
    "аеорсухіјѕԁһӏАВЕКМНОРСТУХІЈЅοαικνρτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ․‐‑‒–—−\u00a0\u2007\u2009\u202f",
    "aeopcyxijsdhlABEKMHOPCTYXIJSoaiKvptuxABEZHIKMNOPTYX.------    ",
) | {0xFF01 + k: 0x21 + k for k in range(94)}  # full-width forms
_LOOK_ALIKE_RUN = re.compile("[" + "".join(map(re.escape, map(chr, _LOOK_ALIKES))) + "]+")

_DIGITS = {word: str(k) for k, word in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT = "(?:" + "|".join(_DIGITS) + ")"
_HOST_DOT = r"(?:[ ]+dot[ ]+|_dot_|[ ]?[\[({<][ ]?(?:dot|\.)[ ]?[\])}>][ ]?|&(?:\#46|\#x2e|period);)"
_INVISIBLE = "[\u00ad\u200b-\u200d\u2060\ufeff]"  # characters without width
_LETTER_ZERO = r"(?:(?<=[0-9])o+(?![a-z])|(?<![a-z])o+(?=[0-9]))"
# A bare "at" counts only before a host name whose dots are written out too, a sign between spaces only before a host name.
_DISGUISES = re.compile(
    rf"(?P<digits>\b{_DIGIT}(?:[ ,-]{{1,3}}{_DIGIT})*\b)"
    rf"|(?P<at>[ ]?[\[({{<][ ]?(?:at|@)[ ]?[\])}}>][ ]?|&(?:\#64|\#x40|commat);"
    rf"|(?:[ ]at[ ]|_at_)(?=[a-z0-9-]+{_HOST_DOT}[a-z0-9])|(?<=[a-z0-9])[ ]@[ ](?=[a-z0-9-]+\.[a-z]))"
    rf"|(?P<dot>{_HOST_DOT})"
    rf"|(?P<plus>\bplus[ ](?=[0-9]|{_DIGIT}\b))"
    rf"|(?P<nothing>{_INVISIBLE}+)"
    rf"|(?P<zeros>{_LETTER_ZERO})",
    re.IGNORECASE,
)
# Whether rewriting can matter at all. A spelled digit can only where another digit or a plus sign is next to it.
_HINT = re.compile(
    r"\bdot\b|[\[({<][ ]?(?:at|@|dot|\.)[ ]?[\])}>]"
    rf"|\b{_DIGIT}\b[ ().,-]++(?:[0-9]|{_DIGIT}\b)"
    rf"|(?:[0-9][ ().-]|\+)[ ().-]*+{_DIGIT}\b"
    rf"|\bplus[ ](?:[0-9]|{_DIGIT}\b)",
    re.IGNORECASE,
)
# The same for disguises without words; a separate pattern, as the one above is slow to look for more.
_SIGNS = re.compile(rf"_(?:dot|DOT)_|[ ]@[ ]|&(?:\#|commat;|period;)|{_INVISIBLE}|[0-9](?:(?=[oO])|(?<=[oO][0-9]))")
_PLAIN = {"at": "@", "dot": ".", "plus": "+", "nothing": ""}

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 if x > 9 else x for x in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written in the ordinary way, by kind in the order of ``KINDS``, then by start."""
    found = list(_emails(text))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "") if len(match[0]) < 40 else ""
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(match[0].count, "0123456789")) <= 15:
            found.append(("phone", *match.span()))
    return found


def _may_be_disguised(text: str) -> bool:
    return bool(_SIGNS.search(text) or _HINT.search(text))


def undisguise(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text with disguises rewritten, and its stretches: begin and end there, begin and end in the source.

    Look-alikes are replaced one for one, so only the other rewritings start a new stretch.
    """
    text = text.translate(_LOOK_ALIKES)
    parts, stretches, done, length = [], [], 0, 0
    for match in _DISGUISES.finditer(text) if _may_be_disguised(text) else ():
        start, end = match.span()
        if match.lastgroup == "digits":
            new = "".join(_DIGITS[word] for word in re.findall(_DIGIT, match[0].lower()))
        else:
            new = "0" * len(match[0]) if match.lastgroup == "zeros" else _PLAIN[match.lastgroup]
        kept = text[done:start]
        parts += [kept, new]
        stretches += [(length, length + len(kept), done, start), (length + len(kept), length + len(kept) + len(new), start, end)]
        length += len(kept) + len(new)
        done = end
    parts.append(text[done:])
    stretches.append((length, length + len(text) - done, done, len(text)))
    return "".join(parts), stretches


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Plain and disguised identifiers, by kind, then by start."""
    plain = plain_spans(text)
    found = [(*span, False) for span in plain]
    rewritten, stretches = (text, []) if text.isascii() and not _may_be_disguised(text) else undisguise(text)
    if rewritten != text:
        taken = sorted((start, end) for _, start, end in plain)
        reach = list(accumulate((end for _, end in taken), max))
        begins = [stretch[0] for stretch in stretches]
        for kind, start, end in plain_spans(rewritten):
            source = []
            for position, side in ((start, 2), (end - 1, 3)):
                begin, finish, source_begin, source_finish = stretch = stretches[bisect_right(begins, position) - 1]
                same_length = finish - begin == source_finish - source_begin
                source.append(source_begin + position - begin + side - 2 if same_length else stretch[side])
            begin, finish = source
            before = bisect_right(taken, (begin, len(text)))
            if text[begin:finish] != rewritten[start:end] and not (before and reach[before - 1] >= finish):
                found.append((kind, begin, finish, True))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1], span[2]))


def _redact(text: str) -> str:
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end, _ in find_spans(text)):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)  # what overlaps an earlier span goes with it
    return "".join(parts) + text[done:]


@F.arrow_udf(ArrayType(SPAN_TYPE, False))
def _find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    fields = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])
    for texts in task_batches(batches):
        spans = (find_spans(text.as_py() or "") for text in texts)
        yield pa.array([[dict(zip(SPAN_TYPE.names, span, strict=True)) for span in row] for row in spans], pa.list_(fields))


@F.arrow_udf(StringType())
def _redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in task_batches(batches):
        yield pa.array([None if not text.is_valid else _redact(text.as_py()) for text in texts], pa.string())


_find, _redacted = _find.asNondeterministic(), _redacted.asNondeterministic()


def personal_data(text: Column) -> Column:
    """All spans of personal data in each text, by kind in the order of ``KINDS``, then by start."""
    return _find(text)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with each span of personal data replaced by its kind in brackets; NULL stays NULL."""
    return docs.withColumn(text, _redacted(F.col(f"`{text}`")))
