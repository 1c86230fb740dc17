"""URL filter: many glob rules run over every URL at once.

All rules are packed side by side into the bits of a few machine words, and
one Shift-And step per URL character moves every rule forward together; a
batch of URLs is stepped as one numpy array. In a rule ``*`` stands for any
run of characters without ``/``, ``**`` for any run and ``?`` for one
character; rules are matched against ``.host/path``.

A host rule such as ``example.com/de/`` covers the host, its subdomains and
every path that starts with the rule's path. The longest fitting host rule
decides; where none fits, the URL is blocked if a pattern of ``blocked``
matches and allowed otherwise. NULL and texts without ``://`` have an empty
host and path, fit no host rule and are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from eventgate.llm.arrays import text_blocks

HOST_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def _in_host(*words: str) -> tuple[str, ...]:
    """Patterns for hosts with one of the words between dots and hyphens."""
    return tuple(f"*{before}{word}{after}**" for word in words for before in ".-" for after in ".-")


def _below_domain(*words: str) -> tuple[str, ...]:
    """Patterns for hosts with one of the words as a whole label below some domain."""
    return tuple(f"*.{word}.*.**" for word in words)


def _top_level(*names: str) -> tuple[str, ...]:
    return tuple(f"*.{name}{after}" for name in names for after in ("", "/**", ":**"))


SPAM = ("*pills**", "*-bets.**", "*casino**", "*spam-**")  # shops, betting and link farms
NO_PAGES = ("**/wp-login.php**", "**/wp-admin/**", "**.exe", "**.apk")  # log-in pages and program downloads
ADVERTISING = (
    *_in_host("ads", "adclick", "adclicks", "adimg", "adserver", "adservers", "adserving", "adservice", "adsystem", "adsrv", "advert", "adverts", "advertising", "banners", "popads", "popunder"),
    *_below_domain("ad"),
)
# Words such as "track" or "pixel" also stand in names of ordinary sites, so they count only below a domain.
TRACKERS = (
    *_in_host("adtrack", "adtracker", "adtracking", "clicktrack", "clicktracker", "telemetry", "tracking", "trk", "webstats"),
    *_below_domain("analytics", "beacon", "clicks", "metrics", "pixel", "track", "tracker"),
)
ADULT = (
    *_in_host("camgirls", "escorts", "milf", "nsfw", "nude", "nudes", "sexcam", "sexcams", "xxx"),
    *("*porn**", "*hentai**", "*.adult.**", "*.sex.**", "*free-sex**", "*live-sex**", "*adult-cam**", "*adult-content**", "*adult-dating**", "*adult-site**", "*adult-video**", "*adults-only**"),
    *_top_level("adult", "sex", "xxx"),
)
BLOCKED = (*SPAM, *NO_PAGES, *ADVERTISING, *TRACKERS, *ADULT)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class GlobSet:
    """Glob patterns as bit masks: state bit i of a pattern says that its first i symbols have matched."""

    def __init__(self, patterns: Sequence[str]):
        enter, stay = [0] * 256, [0] * 256
        begin = accept_at = 0  # the next free bit
        self.accepts = []
        for pattern in patterns:
            begin |= 1 << accept_at
            symbols = pattern.encode()
            i = 0
            while i < len(symbols):
                if symbols[i] == ord("*"):
                    anything = symbols[i : i + 2] == b"**"
                    for byte in range(256):
                        if anything or byte != ord("/"):
                            stay[byte] |= 1 << accept_at
                    i += 2 if anything else 1
                    continue
                accept_at += 1
                for byte in range(256) if symbols[i] == ord("?") else (symbols[i],):
                    enter[byte] |= 1 << accept_at
                i += 1
            self.accepts.append(divmod(accept_at, 64))
            accept_at += 1
        self.words = max(1, -(-accept_at // 64))
        self.begin, self.enter, self.stay = (
            np.array([self._split(mask) for mask in masks], np.uint64) for masks in ([begin], enter, stay)
        )

    def _split(self, mask: int) -> list[int]:
        return [(mask >> (64 * k)) & 0xFFFFFFFFFFFFFFFF for k in range(self.words)]

    def matches(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A row per text and a column per pattern: whether the whole text matches."""
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        at, lengths = starts[:-1][order], lengths[order]
        state = np.repeat(self.begin, len(order), axis=0)
        for step in range(int(lengths[0]) if len(order) else 0):
            live = int(np.searchsorted(-lengths, -step, side="left"))  # texts longer than step
            byte = data[at[:live] + step]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.enter[byte]) | (now & self.stay[byte])
        found = np.empty((len(order), len(self.accepts)), bool)
        for k, (word, bit) in enumerate(self.accepts):
            found[order, k] = (state[:, word] >> np.uint64(bit)) & np.uint64(1)
        return found


def first_match(patterns: Sequence[str], text: Column) -> Column:
    """Position of the first pattern in the list that matches the whole text, or -1."""
    globs = GlobSet(patterns)

    @F.arrow_udf(IntegerType())
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [np.zeros(0, np.int32)]
            for block in text_blocks(column):
                found = globs.matches(block.data, block.starts)
                parts.append(np.where(found.any(axis=1), found.argmax(axis=1), -1).astype(np.int32))
            yield pa.array(np.concatenate(parts))

    return search.asNondeterministic()(text)


def judge_url(
    host: Column,
    path: Column,
    host_rules: Sequence[tuple[str, str]] = HOST_RULES,
    blocked: Sequence[str] = BLOCKED,
) -> Column:
    """A struct of the deciding ``rule`` (NULL if a pattern or nothing decided), ``pattern`` and ``verdict``."""
    ordered = sorted(host_rules, key=lambda rule: (-len(rule[1]), rule[1]))
    patterns = [f"*.{rule}**" for _, rule in ordered] + list(blocked)
    outcomes = F.array(
        *(F.struct(F.lit(rule).alias("rule"), F.lit(None).cast("string").alias("pattern"), F.lit(action).alias("verdict")) for action, rule in ordered),
        *(F.struct(F.lit(None).cast("string").alias("rule"), F.lit(glob).alias("pattern"), F.lit("block").alias("verdict")) for glob in blocked),
        F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("pattern"), F.lit("allow").alias("verdict")),
    )
    return F.element_at(outcomes, F.pmod(first_match(patterns, F.concat(F.lit("."), host, path)), F.lit(len(patterns) + 1)) + 1)
