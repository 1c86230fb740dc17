"""Quality rules on repetition: how much of a text is made of repeated words and lines.

``repetition`` measures, for each whole text, the share of its word characters
that lie in n-grams of several lengths found at least twice in that text, and
in lines that repeat an earlier line. ``quality_verdict`` turns the measures
into a decision; ``keep_good_documents`` filters a table with it.

NULL and empty texts have no words and fail the length rule. Repeated rows are
judged alike. Other columns, whatever their names, pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventgate.llm.arrays import TextBlock, ngram_hashes, repeated, task_batches, text_blocks, within_text

MIN_WORDS = 50
MAX_REPEATED_WORD_PERCENT = 50
# Largest share of word characters allowed inside repeated n-grams, by n-gram length. Words in longer repeated runs
# also lie in shorter ones, so longer runs need lower limits to decide anything.
MAX_NGRAM_COVERAGE = {5: 0.50, 7: 0.45, 10: 0.30}
MAX_LINE_COVERAGE = 0.30
SYMBOLS = b"[#*$%&|<>]"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars")
_NAMES = [*_COUNTS, *(f"gram{n}_chars" for n in MAX_NGRAM_COVERAGE)]


def _covered(starts_repeated: np.ndarray, first: np.ndarray, n: int, words: int) -> np.ndarray:
    """Which words lie in a repeated run of n words."""
    covered = np.zeros(words + n, bool)
    hit = first[starts_repeated]
    for k in range(n):
        covered[hit + k] = True
    return covered[:words]


def _measure(block: TextBlock) -> list[np.ndarray]:
    texts = block.texts
    total = lambda where, weight=None: np.bincount(where, weight, texts).astype(np.int64)
    begin, end, text = block.words()
    chars = block.char_counts()
    size = chars[end] - chars[begin]
    word_hash = block.hashes(begin, end)

    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS[1:-1])] = True
    symbols = total(block.text_of(np.flatnonzero(symbol[block.data])))

    line_begin, line_end, line_text = block.lines()
    word_count = np.zeros(len(block.data) + 1, np.int64)
    word_count[begin + 1] = 1
    word_count = np.cumsum(word_count)
    with_word = word_count[line_end] > word_count[line_begin]
    line_begin, line_end, line_text = line_begin[with_word], line_end[with_word], line_text[with_word]
    keys = within_text(block.hashes(line_begin, line_end), line_text)
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    size_sum = np.concatenate([[0], np.cumsum(size)])
    in_line = size_sum[word_count[line_end]] - size_sum[word_count[line_begin]]

    def gram_cover(n: int) -> np.ndarray:
        grams, first = ngram_hashes(word_hash, text, n)
        return _covered(repeated(within_text(grams, text[first])), first, n, len(text))

    return [
        total(text),
        total(text, size),
        symbols,
        total(line_text[again]),
        total(text[gram_cover(3)]),
        total(line_text[again], in_line[again]),
        *(total(text, size * gram_cover(n)) for n in MAX_NGRAM_COVERAGE),
    ]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in _NAMES]))
def _repetition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in task_batches(batches):
        parts = [_measure(block) for block in text_blocks(column)]
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(_NAMES)
        yield pa.StructArray.from_arrays([pa.array(x) for x in columns], _NAMES)


_repetition = _repetition.asNondeterministic()  # keeps later filters from running it a second time


def repetition(text: Column) -> Column:
    """A struct of counts for each text; see the module's description.

    ``n_repeat_words`` counts words inside runs of three that occur twice or
    more, ``line_chars`` the word characters in lines that repeat an earlier
    one, and ``gramN_chars`` those inside repeated runs of N words.
    """
    return _repetition(text)


def basic_failure(measures: Column) -> Column:
    """Too short, or over half of the words stand in repeated runs of three."""
    return (measures.n_words < MIN_WORDS) | (
        measures.n_repeat_words * 100 > measures.n_words * MAX_REPEATED_WORD_PERCENT
    )


def quality_verdict(measures: Column) -> Column:
    """Whether a text passes every rule."""
    within = measures.line_chars <= measures.word_chars * MAX_LINE_COVERAGE
    for n, share in MAX_NGRAM_COVERAGE.items():
        within &= measures[f"gram{n}_chars"] <= measures.word_chars * share
    return ~basic_failure(measures) & within


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes the rules, with their own columns only."""
    own, taken = "measures", {name.lower() for name in docs.columns}
    while own in taken:
        own += "_"
    judged = docs.withColumn(own, repetition(F.col(f"`{text}`")))
    return judged.filter(quality_verdict(F.col(own))).drop(own)
