"""Byte-level BPE encoding and decoding, with the work for shared prefixes done once.

In BPE, the tokens of a prefix are settled by its last token alone: the last
token of a text is the one vocabulary string that ends it and stays next to
the last token of what stands before it. The distinct words of a batch are
inserted into a trie in sorted order, which visits its nodes depth first: each
word leaves the branch of the word before it where the two differ. So only one
branch is held at a time, last tokens pass from each of its nodes to the next,
and those of a shared prefix are found once. Every word reads its tokens off
its branch.

``encode`` gives the ids that the ``tokenizers`` library gives for the whole
text without added special tokens, and ``decode`` the text that it decodes
them to, special tokens kept. NULL and empty texts encode to no ids; NULL id
lists decode to an empty text and ids outside the vocabulary to nothing.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from eventgate.llm.arrays import task_batches
from eventgate.llm.tokens import PieceTable, Remembered, text_groups, tokenizer_text

SPACE = "\u0120"  # stands for a space in the vocabulary
REMEMBERED_PAIRS = 1_000_000
REMEMBERED_PIECES = 350_000
TOKEN_BITS = 24
GROUP_LETTERS = 3 << 20  # texts encoded together; the more, the more words share their prefixes


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer.

    Printable characters stand for their own code; the other bytes take the
    code points from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


class TrieEncoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.strings = {token: word for word, token in self.vocabulary.items()}
        self.beginnings = {word[:end] for word in self.vocabulary for end in range(len(word) + 1)}
        self.endings = Remembered(self._endings)
        self.stays: dict[int, bool] = {}  # by both tokens in one number
        self.special = {token.content: np.int32(number).tobytes() for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.new_pieces: dict[str, bytes] = {}
        self.pieces = PieceTable(lambda piece: self.new_pieces[piece], REMEMBERED_PIECES)

    def _endings(self, text: str) -> list[tuple[int, int, str]]:
        """All tokens that end the text, longest first, each with its length and the longest ending that a token may go on from."""
        endings = [text[start:] for start in range(len(text) + 1)]
        growing = next(ending for ending in endings if ending in self.beginnings)
        return [(self.vocabulary[ending], len(ending), growing) for ending in endings if ending in self.vocabulary]

    def _side_by_side(self, before: int, token: int) -> bool:
        """Whether the tokenizer leaves these two tokens as they are when one follows the other."""
        text = self.strings[token] if before < 0 else self.strings[before] + self.strings[token]
        known = [found.id for found in self.model.tokenize(text)] == ([token] if before < 0 else [before, token])
        if len(self.stays) < REMEMBERED_PAIRS:
            self.stays[(before << TOKEN_BITS) + token] = known
        return known

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each distinct word, as the bytes of 32-bit integers."""
        # The branch: last token of each prefix, its length, and the ending that a longer token may go on from.
        encoded, before, path = {}, "", [(-1, 0, "")]
        endings, stays = self.endings, self.stays
        for word in sorted(words):
            shared = 0
            for old, new in zip(before, word, strict=False):
                if old != new:
                    break
                shared += 1
            del path[shared + 1 :]
            for letter in word[shared:]:
                for found in endings[path[-1][2] + letter]:
                    last, token = path[-found[1]][0], found[0]
                    known = stays.get((last << TOKEN_BITS) + token)
                    if known or (known is None and self._side_by_side(last, token)):
                        path.append(found)
                        break
                else:
                    raise ValueError(f"the vocabulary has no token for {letter!r}")
            ids, end = array("i"), len(word)
            while end:
                token, length, _ = path[end]
                ids.append(token)
                end -= length
            ids.reverse()
            encoded[word], before = ids.tobytes(), word
        return encoded

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _encode_pieces(self, alone: set[str], after_space: set[str]) -> dict[str, bytes]:
        """Ids of each piece; to those of ``after_space`` a first space belongs."""
        # Each space begins a word, so pieces without other white space are cut into words in one go.
        plain = [piece for piece in after_space if piece.split() == [piece]]
        together = self._words("".join([" " + piece for piece in plain]))
        split = {piece: self._words(piece) for piece in alone.union([" " + piece for piece in after_space.difference(plain)])}
        words = self.encode_words({*together, *chain.from_iterable(split.values())})
        found = {piece: b"".join([words[word] for word in words_of]) for piece, words_of in split.items()}
        starts = [k for k, word in enumerate(together) if word[0] == SPACE]
        for piece, start, end in zip(plain, starts, [*starts[1:], len(together)][: len(starts)], strict=True):
            found[" " + piece] = b"".join([words[word] for word in together[start:end]])
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as the bytes of 32-bit integers."""
        # Ordinary parts of a text stand at even places, special strings at odd ones.
        parts = [self.special_pattern.split(text) if self.special_pattern else [text] for text in texts]
        cut = [[self.special[part] if k % 2 else self.pieces.cut(part) for k, part in enumerate(text)] for text in parts]
        ordinary = [pieces for text in cut for pieces in text[::2]]
        alone = set().union(*[pieces for pieces, _ in ordinary])
        after_space = set().union(*[pieces for _, pieces in ordinary])
        self.new_pieces = self._encode_pieces(
            {piece for piece in alone if piece not in self.pieces.alone}, {piece for piece in after_space if piece not in self.pieces.after_space}
        )
        return [b"".join([part if k % 2 else b"".join(self.pieces.look_up(*part)) for k, part in enumerate(text)]) for text in cut]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> TrieEncoder:
    return TrieEncoder(definition)


def _id_lists(encoder: TrieEncoder, texts: pa.Array) -> pa.ListArray:
    ids = [row for group in text_groups(texts, GROUP_LETTERS) for row in encoder.encode(group)]
    ends = np.cumsum([0, *map(len, ids)]) // 4
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def encode(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The ids of each text, as an array of integers."""
    definition = spark.sparkContext.broadcast(tokenizer_text(tokenizer_file))

    @F.arrow_udf(ArrayType(IntegerType(), False))
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(definition.value)
        for texts in task_batches(batches):
            yield _id_lists(encoder, texts)

    return to_ids.asNondeterministic()(text)


@lru_cache(maxsize=2)
def _token_bytes(definition: str) -> pa.Array:
    """The bytes that each id stands for, and an empty entry at the end."""
    tokenizer, alphabet = Tokenizer.from_str(definition), byte_alphabet()
    strings = {number: bytes([alphabet[letter] for letter in word]) for word, number in tokenizer.get_vocab(with_added_tokens=False).items()}
    strings |= {number: token.content.encode() for number, token in tokenizer.get_added_tokens_decoder().items()}
    return pa.array([strings.get(number, b"") for number in range(max(strings) + 2)], pa.large_binary())


def _decoded(strings: pa.Array, lists: pa.ListArray) -> pa.Array:
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    known = (ids >= 0) & (ids < len(strings))
    found = strings.take(pa.array(np.where(known, ids, len(strings) - 1)))
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.frombuffer(found.buffers()[1], np.int64)[np.cumsum([0, *lengths])]
    data = found.buffers()[2] or pa.py_buffer(b"")
    try:
        return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), data]).cast(pa.string())
    except pa.ArrowInvalid:  # some ids do not end at the end of a character
        view = memoryview(data)
        return pa.array([str(view[start:end], "utf-8", "replace") for start, end in zip(ends, ends[1:], strict=False)], pa.string())


def decode(spark: SparkSession, ids: Column, tokenizer_file: str) -> Column:
    """The text that each array of ids stands for."""
    definition = spark.sparkContext.broadcast(tokenizer_text(tokenizer_file))

    @F.arrow_udf(StringType())
    def to_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings = _token_bytes(definition.value)
        for lists in task_batches(batches):
            yield _decoded(strings, lists)

    return to_text.asNondeterministic()(ids)


def round_trip(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """A struct of each text's ``ids`` and the text ``decoded`` from them, both made by one worker."""
    definition = spark.sparkContext.broadcast(tokenizer_text(tokenizer_file))

    @F.arrow_udf(StructType([StructField("ids", ArrayType(IntegerType(), False)), StructField("decoded", StringType())]))
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, strings = _encoder(definition.value), _token_bytes(definition.value)
        for texts in task_batches(batches):
            ids = _id_lists(encoder, texts)
            yield pa.StructArray.from_arrays([ids, _decoded(strings, ids)], ["ids", "decoded"])

    return there_and_back.asNondeterministic()(text)
