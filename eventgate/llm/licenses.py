"""License notices in documents, found even when slightly altered.

Runs of words winnowed from each template are its fingerprints. An inverted index
of them picks the candidate places in a text. A sequence alignment in a narrow band
around each place measures how much of the template is there and where it begins
and ends.

A notice may lack a fifth of its template's words. However these lie, some stretch
of the template stays whole, and the winnowing window is no longer than that
stretch, so that a fingerprint is always left in it. Short templates have single
words as fingerprints, long ones pairs. In a long notice, words put in between count
like missing ones: where both together exceed a fifth of the template, it may be overlooked.

Names, variants and version numbers tell licenses apart. They must be the same in
the text as in the template, however much of the rest agrees. A license that has
several versions is reported only where its notice gives one.

Words are compared without case and punctuation. NULL and empty texts have no
notices; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from eventgate.llm.arrays import PUNCTUATION, TextBlock, ngram_hashes, text_blocks

MIN_COVERAGE = 0.8
# Words that tell one license from another; a zero says nothing, as version 2 is version 2.0.
NAMES = (
    "affero agpl apache artistic boost bsd cc0 cddl eclipse epl eupl gpl isc lesser lgpl library mit mozilla mpl "
    "nc nd noncommercial noderivatives noderivs sa sharealike unlicense wtfpl zlib"
).split()
VERSIONS = {word: word[-1] for k in range(1, 10) for word in (f"{k}", f"v{k}")}
PAIRS_FROM = 20  # words a template must have for fingerprints of two words
# Words too frequent in any text to look for first.
FREQUENT = frozenset("a above all and any are as at be by following for free from in is it may no not of on or other person that the this to under use with without you".split())

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
_BSD_CLAUSES = (
    f"{_BSD_TERMS}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


def _under(*names: str) -> tuple[str, ...]:
    """Short notices that give a license by name."""
    return tuple(f"{verb} under the {name}" for name in names for verb in ("Licensed", "Released"))


def _gnu(kind: str, short: str, version: str) -> tuple[str, ...]:
    title = f"GNU {kind}General Public License"
    return (
        *_under(f"{title}, version {version}", f"{title} v{version}", f"{short} version {version}", f"{short} v{version}", f"GNU {short} v{version}", f"{short}v{version}"),
        *(_under(f"GNU {kind}GPL v{version}") if kind else ()),
        f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation, "
        f"either version {version} of the License, or (at your option) any later version.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"you can redistribute it and/or modify it under the terms of the {title} version {version} as published by the Free Software Foundation",
    )


def _creative_commons() -> dict[str, tuple[str, ...]]:
    parts = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    notices = {}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            title = "-".join(parts[part] for part in kind.split("-"))
            if version != "4.0":
                title = title.replace("NoDerivatives", "NoDerivs")
            scope = {"4.0": "International ", "3.0": "Unported "}.get(version, "")
            notices[f"CC-{kind}-{version}"] = (
                f"Licensed under CC {kind} {version}.",
                f"licensed under a Creative Commons {title} {version} {scope}License",
                f"creativecommons.org/licenses/{kind.lower()}/{version}",
            )
    return notices


# Notices as their publishers word them, by SPDX identifier. Names of the GNU licenses hold for "only" and "or later" alike.
NOTICES = {
    "LicenseRef-All-Rights-Reserved": (
        "All rights reserved.",
        "All rights are reserved.",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "Tutti i diritti riservati",
        "Todos os direitos reservados",
        "Alle rechten voorbehouden",
        "may be reproduced, distributed, or transmitted in any form or by any means without the prior written permission of the publisher",
    ),
    "MIT": (
        *_under("MIT License"),
        "Licensed under MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "MIT-0": ("Licensed under MIT-0", *_under("MIT No Attribution License")),
    "Apache-2.0": (
        *_under("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
        "Licensed under Apache 2.0",
        'you may not use this file except in compliance with the License. You may obtain a copy of the License at '
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "Apache-1.1": _under("Apache Software License, Version 1.1", "Apache License 1.1"),
    **{f"GPL-{version}.0": _gnu("", "GPL", version) for version in "123"},
    "LGPL-2.0": _gnu("Library ", "LGPL", "2"),
    "LGPL-2.1": _gnu("Lesser ", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser ", "LGPL", "3"),
    "AGPL-3.0": _gnu("Affero ", "AGPL", "3"),
    "BSD-2-Clause OR BSD-3-Clause": (_BSD_TERMS, *_under("BSD License")),
    "BSD-2-Clause": (_BSD_CLAUSES, *_under("BSD 2-Clause License", "Simplified BSD License")),
    "BSD-3-Clause": (f"{_BSD_CLAUSES} {_BSD_NAMES_CLAUSE}", _BSD_NAMES_CLAUSE, *_under("BSD 3-Clause License", "New BSD License", "Modified BSD License")),
    "BSD-4-Clause": (
        f"{_BSD_CLAUSES} All advertising materials mentioning features or use of this software must display the following acknowledgement",
        *_under("BSD 4-Clause License", "Original BSD License"),
    ),
    "0BSD": (f'{_ISC_GRANT}. THE SOFTWARE IS PROVIDED "AS IS"', *_under("Zero-Clause BSD License")),
    "ISC": (
        f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
        *_under("ISC License"),
    ),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1", *_under("Mozilla Public License 1.1", "MPL 1.1")),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        *_under("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    ),
    **{
        f"EPL-{version}": (
            f"made available under the terms of the Eclipse Public License v{version}",
            f"made available under the terms of the Eclipse Public License {version}",
            *_under(f"Eclipse Public License, version {version}", f"Eclipse Public License {version}", f"EPL {version}"),
        )
        for version in ("1.0", "2.0")
    },
    "Unlicense": ("This is free and unencumbered software released into the public domain.", *_under("Unlicense")),
    "CC0-1.0": (
        "Licensed under CC0 1.0",
        *_under("CC0 1.0 Universal license"),
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.", *_under("Boost Software License 1.0")),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions",
        *_under("zlib License"),
    ),
    "Artistic-2.0": _under("Artistic License 2.0"),
    "CDDL-1.0": ("subject to the terms of the Common Development and Distribution License, Version 1.0", *_under("CDDL 1.0")),
    "EUPL-1.2": ("Licensed under the EUPL, Version 1.2", "Licensed under the European Union Public Licence 1.2"),
    "OFL-1.1": ("This Font Software is licensed under the SIL Open Font License, Version 1.1.",),
    "WTFPL": _under("WTFPL", "Do What The Fuck You Want To Public License"),
    **_creative_commons(),
}
NOTICES = {name: (*texts, *(f"SPDX-License-Identifier: {one}" for one in [name] if " " not in one)) for name, texts in NOTICES.items()}

NOTICE_TYPE = StructType(
    [
        StructField("license", StringType(), False),
        StructField("start", IntegerType(), False),
        StructField("end", IntegerType(), False),
        StructField("coverage", DoubleType(), False),
    ]
)


def align(template: np.ndarray, words: np.ndarray, diagonal: int) -> tuple[int, int, int]:
    """Matched words of the template, and the first and last word matched, near ``diagonal``.

    The alignment may skip words on either side but stays in a band whose width follows the template's length.
    """
    band = 2 + len(template) // 10
    nothing = (0, 0, -1, -1)  # score, matched, first, last
    above = [nothing] * (2 * band + 2)
    best = nothing
    for i, word in enumerate(template.tolist()):
        row = [nothing] * (2 * band + 2)
        for b in range(2 * band + 1):
            j = i + diagonal - band + b
            up, left = above[b + 1], row[b - 1] if b else nothing
            choice = max((up[0] - 1, *up[1:]), (left[0] - 1, *left[1:]), nothing)
            if 0 <= j < len(words) and words[j] == word:
                score, matched, first, _ = above[b]
                choice = max(choice, (score + 2, matched + 1, j if first < 0 else first, j))
            row[b] = choice
            best = max(best, choice)
        above = row
    return best[1:]


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    lowered = block.lowered()
    begin, end, text = lowered.words(PUNCTUATION)
    return lowered.hashes(begin, end), text, begin, end


def _hashes(text: str) -> np.ndarray:
    return _words(next(text_blocks(pa.array([text]))))[0]


_TELLING = dict(zip(_hashes(" ".join([*NAMES, *VERSIONS])).tolist(), [*NAMES, *VERSIONS.values()], strict=True))


def _telling(words: np.ndarray) -> tuple[list[str], list[str]]:
    """Names and version numbers among the words."""
    told = sorted(_TELLING[word] for word in words.tolist() if word in _TELLING)
    return [word for word in told if not word.isdigit()], [word for word in told if word.isdigit()]


@dataclass
class Template:
    license: str
    words: np.ndarray
    needed: int

    def __post_init__(self):
        self.distinct = frozenset(self.words.tolist())
        self.distinct_needed = self.needed - (len(self.words) - len(self.distinct))
        self.names, self.versions = _telling(self.words)

    def agrees(self, words: np.ndarray) -> bool:
        """Whether the words name the same license; without a version in the template, numbers only count clauses."""
        names, versions = _telling(words)
        return names == self.names and (versions == self.versions or not self.versions)


def winnowed(words: list[str], missing: int) -> tuple[int, list[int]]:
    """Length of a template's fingerprints and the places where they begin, if up to ``missing`` words may be damaged.

    Of each window of runs the rarest is taken, names first.
    """
    size = 1 if len(words) < PAIRS_FROM else 2
    whole = math.ceil((len(words) - missing) / (missing + 1))

    def frequency(place: int) -> tuple:
        run = words[place : place + size]
        return not any(word in NAMES for word in run), sum(word in FREQUENT for word in run), -sum(map(len, run)), place

    window = whole - size + 1
    places = {min(range(first, first + window), key=frequency) for first in range(len(words) - whole + 1)}
    rarest = sorted(places, key=frequency)
    # A missing word takes one single-word fingerprint away, so one more than can be missing is enough.
    return size, rarest[: missing + 1] if size == 1 else rarest


class NoticeIndex:
    def __init__(self, notices: Mapping[str, tuple[str, ...]], min_coverage: float):
        self.templates, self.places = [], defaultdict(lambda: defaultdict(list))
        for name, texts in notices.items():
            for text in texts:
                spelled = "".join(letter if letter.isalnum() else " " for letter in text.lower()).split()
                template = Template(name, _hashes(text), math.ceil(min_coverage * len(spelled) - 1e-9))
                size, places = winnowed(spelled, len(spelled) - template.needed)
                runs, _ = ngram_hashes(template.words, np.zeros(len(spelled), np.int64), size)
                for k in places:
                    self.places[size][int(runs[k])].append((len(self.templates), k))
                self.templates.append(template)
        self.fingerprints = {size: np.array(sorted(places), np.uint64) for size, places in self.places.items()}

    def _candidates(self, words: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Word, template and place in the template of every fingerprint found."""
        for size, known in self.fingerprints.items():
            runs, first = ngram_hashes(words, text, size)
            hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, runs), len(known) - 1)] == runs)
            for k, run in zip(first[hits].tolist(), runs[hits].tolist(), strict=True):
                for which, place in self.places[size][run]:
                    yield k, which, place

    def find(self, block: TextBlock) -> list[list[dict]]:
        """Notices in each text of the block, in order; of overlapping ones the longest match stays."""
        words, text, begin, end = _words(block)
        found: list[list[dict]] = [[] for _ in range(block.texts)]
        limits = np.searchsorted(text, np.arange(block.texts + 1)).tolist()
        matches, tried = defaultdict(set), set()
        for k, which, place in self._candidates(words, text):
            # The text belongs to the key, as a notice may seem to begin before its text does.
            number = int(text[k])
            if (number, which, k - place) in tried:
                continue
            template = self.templates[which]
            length = len(template.words)
            spare = 4 + length // 5
            low_near = max(limits[number], k - place - spare)
            near = words[low_near : min(limits[number + 1], k - place + length + spare)]
            if len(template.distinct.intersection(near.tolist())) < template.distinct_needed:
                continue
            tried.add((number, which, k - place))
            matched, start, last = align(template.words, near, k - place - low_near)
            if matched >= template.needed and template.agrees(near[start : last + 1]):
                matches[number].add((-matched, -matched / length, low_near + start, low_near + last, template.license))
        characters = block.char_counts() if matches else None
        for number, spans in matches.items():
            taken: list[tuple[int, int]] = []
            for _, coverage, start, last, name in sorted(spans):
                if all(last < other_start or start > other_last for other_start, other_last in taken):
                    taken.append((start, last))
                    offset = characters[block.starts[number]]
                    found[number].append(
                        {"license": name, "start": int(characters[begin[start]] - offset), "end": int(characters[end[last]] - offset), "coverage": -coverage}
                    )
            found[number].sort(key=lambda notice: notice["start"])
        return found


def find_notices(text: Column, notices: Mapping[str, tuple[str, ...]] = NOTICES, min_coverage: float = MIN_COVERAGE) -> Column:
    """An array of the license notices in each text: license, character span and share of the template matched."""
    index = NoticeIndex(notices, min_coverage)
    row_type = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())]))

    @F.arrow_udf(ArrayType(NOTICE_TYPE, False))
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([row for block in text_blocks(texts) for row in index.find(block)], row_type)

    return find.asNondeterministic()(text)
