"""Token counts of whole texts for a byte-level BPE tokenizer.

Most words never need a merge: the counter first proves, once per worker,
which vocabulary strings the tokenizer keeps as a single token, and counts
every pre-token found among them as one. Only the rest is merged.

A text is cut at its spaces and the result for each piece is remembered, so a
frequent word costs one dictionary look-up. The memory is bounded: once it is
full, rarer pieces are worked out again each time. Counts equal those of the
``tokenizers`` library on the whole text, with special strings such as
``<|endoftext|>`` read as it reads them by default. NULL and empty texts have
no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

REMEMBERED_PIECES = 400_000
LONG_PIECE = 200  # characters; longer pieces hardly come back and are not remembered
_SPACE = "\t-\r \x85\xa0  -     　"
# A space with white space on both sides, or at the end after white space, is part of a longer run.
_SPACE_IN_RUN = re.compile(r"\s (?!\S)")
_RUNS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class Remembered(dict):
    """Results of a function of one text, kept up to a fixed number of texts."""

    def __init__(self, function: Callable[[str], object], limit: int = REMEMBERED_PIECES):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, text: str):
        result = self.function(text)
        if len(self) < self.limit and len(text) <= LONG_PIECE:
            self[text] = result
        return result


class PieceTable:
    """Values of a text's pieces, where ``value`` gives the value of one piece.

    No pre-token of a byte-level tokenizer spans two pieces, so the values of
    the pieces put together are the value of the text.
    """

    def __init__(self, value: Callable[[str], object], limit: int = REMEMBERED_PIECES):
        self.alone = Remembered(value, limit)
        self.after_space = Remembered(lambda piece: value(" " + piece), limit)

    @staticmethod
    def cut(text: str) -> tuple[list[str], list[str]]:
        """The pieces of a text in order: first those to be taken as they are, then those that follow a space."""
        if _SPACE_IN_RUN.search(text):
            return _RUNS.findall(text), []
        first, *rest = text.split(" ")
        return [first] if first else [], rest

    def look_up(self, alone: list[str], after_space: list[str]) -> Iterator:
        return chain(map(self.alone.__getitem__, alone), map(self.after_space.__getitem__, after_space))

    def values(self, text: str) -> Iterator:
        return self.look_up(*self.cut(text))


def text_groups(texts: pa.Array, letters: int) -> Iterator[list[str]]:
    """Consecutive texts of about so many letters together; NULL is an empty text."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= letters:
            yield group
            group, size = [], 0
    yield group


def tokenizer_text(path: str) -> str:
    """The tokenizer file's content, to be sent to the workers."""
    return Path(path).read_text(encoding="utf-8")


class TokenCounter:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        model = self.tokenizer.model
        self.whole = {word for word in self.tokenizer.get_vocab(with_added_tokens=False) if len(model.tokenize(word)) == 1}
        special = sorted((token.content for token in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.pieces = PieceTable(self._count_piece)

    def _count_piece(self, piece: str) -> int:
        words = [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)]
        return sum(1 if word in self.whole else len(self.tokenizer.model.tokenize(word)) for word in words)

    def count(self, text: str) -> int:
        """Tokens of the whole text, each special string counting as one."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(self.pieces.values(part)) for part in parts)


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each text, as a long."""
    definition = spark.sparkContext.broadcast(tokenizer_text(tokenizer_file))

    @F.arrow_udf(LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(definition.value)
        for texts in batches:
            yield pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())

    return count.asNondeterministic()(text)
