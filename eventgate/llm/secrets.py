"""Secrets in texts: credentials by their form, and random strings by tests of randomness.

Three forms are found by pattern: values assigned to a name such as ``password``
(``assign``), access key ids (``access``) and long runs of hexadecimal digits (``hex``).

Other keys have no form of their own, but look random. Every long run of the
letters used to encode keys is tested as the narrowest encoding that it fits
(hexadecimal, one case, or base 64), always against ordinary writing:

* chi-squared: ordinary writing uses few symbols often, random keys use all alike;
* runs: ordinary writing seldom changes between small letters, capitals, digits and
  signs, random keys do so all the time;
* serial correlation: what counts up or repeats itself is not random, however even its symbols are.

The first two give a probability that ordinary writing of this length looks so
random. Over all texts, strings of similar length are then accepted from the most
random on, as long as at most ``FALSE_SHARE`` of those accepted would be ordinary
(Benjamini and Hochberg's procedure within each class of length, so that many
short words don't hide a few long keys).

Everything is a Spark SQL expression. NULL and empty texts have no spans; spans count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventgate.llm.staging import staged

KINDS = ("assign", "access", "hex")
RANDOM = "random"
FALSE_SHARE = 0.01

# An assigned value's name in either case, a quote, the sign and the value.
_ASSIGN = r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ASSIGNED_LETTERS = 6
_ACCESS = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"
# Assigned values are matched first, so that they are not reported again as random strings.
_CANDIDATE = _ASSIGN + "|[A-Za-z0-9+/_-]{16,}={0,2}"
_UUID = "(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
# Random strings have a serial correlation of more than this over the root of their length in 1 of 370 cases.
_CORRELATION_LIMIT = 3.0
_BIN = 0.02
_MOST_EVIDENCE = 12.0


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_totals(values: Column) -> Column:
    """Sums of an array of integers up to each element, in blocks, so that long arrays are not copied for every element."""
    zero = F.lit(0)

    def totals(block: Column, first: Column) -> Column:
        sums = F.aggregate(block, F.array(first), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))
        return F.slice(sums, 2, F.size(block))

    def joined(blocks: Column) -> Column:
        before = F.concat(F.array(zero), totals(F.transform(blocks, lambda block: F.aggregate(block, zero, lambda a, x: a + x)), zero))
        return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), totals))

    def in_blocks(values: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(values))).cast("int"), F.lit(1))
        starts = F.filter(F.sequence(zero, F.size(values), width), lambda start: start < F.size(values))
        return once(F.transform(starts, lambda start: F.slice(values, start + 1, width)), joined)

    return once(values, in_blocks)


def _matches(text: Column, pattern: str) -> Column:
    """Start, end and text of every match of the pattern, from left to right."""

    def spans(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap))
        steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, match: gap + F.char_length(match))
        return F.zip_with(found, running_totals(steps), lambda match, end: F.struct((end - F.char_length(match)).alias("start"), end.alias("end"), match.alias("text")))

    found = once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,text:string>>"))


def _spans(matches: Column, kind: str) -> Column:
    rank = (*KINDS, RANDOM).index(kind)
    return F.transform(matches, lambda m: F.struct(m.start.alias("start"), F.lit(rank).alias("rank"), m.end.alias("end"), F.lit(kind).alias("kind")))


def plain_secrets(text: Column) -> Column:
    """Spans of the three forms, in order of their start and then of :data:`KINDS`."""
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(_matches(text, _ASSIGN), lambda m: F.char_length(F.regexp_extract(m.text, _ASSIGN, 1)) >= _ASSIGNED_LETTERS)
    found = (assigned, _matches(text, _ACCESS), _matches(text, _HEX))
    return F.array_sort(F.concat(*[_spans(matches, kind) for matches, kind in zip(found, KINDS, strict=True)]))


def _evenness(letters: Column, n: Column, symbols: Column, equal: Column) -> Column:
    """How far the chi-squared statistic of the symbols' counts lies below that of ordinary writing."""
    # Adding twice the length of the run of equal letters, less one, gives the sum of the squared counts.
    squares = F.aggregate(
        F.array_sort(letters),
        F.struct(F.lit("").alias("letter"), F.lit(0).alias("run"), F.lit(0.0).alias("sum")),
        lambda s, x: F.struct(
            x.alias("letter"), F.when(x == s.letter, s.run + 1).otherwise(1).alias("run"), (s.sum + F.when(x == s.letter, s.run * 2 + 1).otherwise(1)).alias("sum")
        ),
        lambda s: s.sum,
    )
    excess = n * (symbols * equal - 1)
    return (symbols - 1 + excess - (squares * symbols / n - n)) / F.sqrt(2 * (symbols - 1) + 4 * excess)


def _restlessness(value: Column, n: Column, ordinary: Column) -> Column:
    """How far the changes between small letters, capitals, digits and signs exceed their ordinary share."""
    changes = F.char_length(F.regexp_replace(value, "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+", ".")) - 1
    return (changes - (n - 1) * ordinary) / F.sqrt((n - 1) * ordinary * (1 - ordinary))


def _correlated(letters: Column, n: Column) -> Column:
    """Whether neighbouring characters depend on each other more than random ones would."""
    names = ("first", "before", "sum", "squares", "products")

    def add(s: Column, letter: Column) -> Column:
        x = F.ascii(letter).cast("double")
        values = (F.coalesce(s.first, x), x, s.sum + x, s.squares + x * x, s.products + F.coalesce(s.before, F.lit(0.0)) * x)
        return F.struct(*[value.alias(name) for name, value in zip(names, values, strict=True)])

    def judge(s: Column) -> Column:
        mean = s.sum / n
        together = s.products - mean * (2 * s.sum - s.first - s.before) + (n - 1) * mean * mean
        return F.abs(together) * F.sqrt(n) > (s.squares - n * mean * mean) * _CORRELATION_LIMIT

    nothing = [F.lit(None if name in ("first", "before") else 0.0).cast("double").alias(name) for name in names]
    return F.aggregate(letters, F.struct(*nothing), add, judge)


def randomness(value: Column) -> Column:
    """How many standard deviations a string lies above ordinary writing of its length; NULL where it counts up or repeats itself."""
    n = F.char_length(value).cast("double")

    def by_encoding(if_hex: float, if_one_case: float, otherwise: float) -> Column:
        return F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), if_hex).when(value.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), if_one_case).otherwise(otherwise)

    def tested(letters: Column) -> Column:
        # Two symbols of ordinary words are equal in 6.6 % of cases, two digits in 10 %.
        evenness = _evenness(letters, n, by_encoding(16.0, 36.0, 64.0), by_encoding(0.1, 0.066, 0.066))
        restlessness = _restlessness(value, n, by_encoding(0.05, 0.08, 0.25))
        return F.when(~_correlated(letters, n), (evenness + restlessness) / F.sqrt(F.lit(2.0)))

    return once(F.filter(F.split(value, ""), lambda letter: letter != ""), tested)


def upper_tail(z: Column) -> Column:
    """Probability that a normal variable exceeds ``z``, for ``z`` of 0 and more (Abramowitz and Stegun, 26.2.17)."""
    t = 1 / (1 + 0.2316419 * z)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.exp(-z * z / 2) * 0.3989422804014327 * series


def _length_class(start: Column, end: Column) -> Column:
    """Lengths within a factor of two share a class."""
    return F.floor(F.log2((end - start).cast("double"))).cast("int")


def _candidates(text: Column) -> Column:
    """Long runs of key letters with their evidence for being random."""
    runs = F.filter(
        _matches(F.coalesce(text, F.lit("")), _CANDIDATE),
        lambda m: m.text.rlike("^[^=:]{16,}={0,2}$") & ~m.text.rlike(f"^[0-9]+$|^[a-z]+$|^[A-Z]+$|{_ACCESS}|^{_HEX}$|{_UUID}"),
    )

    def tested(m: Column) -> Column:
        evidence = once(randomness(m.text), lambda z: F.when(z.isNotNull(), F.least(z, F.lit(_MOST_EVIDENCE))))
        return F.struct(m.start.alias("start"), m.end.alias("end"), evidence.alias("evidence"))

    return F.transform(runs, tested)


def _thresholds(candidates: DataFrame, false_share: float) -> dict[int, float]:
    """Per class of length, the least evidence that is accepted; one row for each class comes to the driver."""
    level = F.floor(F.greatest(F.col("evidence"), F.lit(0.0)) / _BIN)
    binned = candidates.groupBy(_length_class(F.col("start"), F.col("end")).alias("length"), level.alias("level")).agg(F.count(F.lit(1)).alias("n"))
    length = Window.partitionBy("length")
    expected = upper_tail(F.col("level") * _BIN) * F.sum("n").over(length)
    accepted = binned.select("length", "level", expected.alias("expected"), F.sum("n").over(length.orderBy(F.desc("level"))).alias("accepted"))
    passing = accepted.filter((F.col("level") > 0) & (F.col("expected") <= false_share * F.col("accepted")))
    return {row["length"]: row["least"] * _BIN for row in passing.groupBy("length").agg(F.min("level").alias("least")).collect()}


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """Every row's key with its ``plain`` spans and its ``random`` ones, each a list of start, rank, end and kind."""
    tested = staged(docs.select(F.col(key), plain_secrets(F.col(text)).alias("plain"), _candidates(F.col(text)).alias("candidates")), "secrets")
    least = _thresholds(tested.select(F.inline("candidates")).filter("evidence IS NOT NULL"), false_share)
    thresholds = F.create_map(*[F.lit(x) for pair in least.items() for x in pair]) if least else F.lit(None).cast("map<int,double>")
    found = F.filter("candidates", lambda c: F.coalesce(c.evidence >= F.try_element_at(thresholds, _length_class(c.start, c.end)), F.lit(False)))
    return tested.select(key, "plain", _spans(found, RANDOM).alias(RANDOM))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
