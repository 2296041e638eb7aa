"""License notices in texts: fingerprints pick candidates, an alignment in a band measures them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from foilwatch.llm.common import shingle_hashes

#: The notices by which works state their license, by SPDX identifier.
NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the
        names of its contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version. This program is distributed in the hope that it will be useful, but
        WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
        PURPOSE. See the GNU General Public License for more details.""",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "This work is dedicated to the public domain under CC0 1.0.",
}

_GPL = ("GNU General Public License version 3", "GNU General Public License v3", "GNU GPL version 3", "GNU GPL v3", "GNU GPLv3",
        "GPL version 3", "GPL v3", "GPLv3", "GNU General Public License 3.0", "GNU GPL 3.0", "GPL 3.0")
_LATER = ("or later", "or newer", "or any later version", "or at your option any later version")

#: What a short statement such as "Released under the MIT License" calls a license, by SPDX identifier.
#: The identifiers themselves count too.
NAMES = {
    "Apache-2.0": ("Apache License Version 2.0", "Apache License v2.0", "Apache License 2.0", "Apache Version 2.0", "Apache v2.0"),
    "MIT": ("Expat",),
    "BSD-3-Clause": ("3-Clause BSD", "Three-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"),
    "GPL-3.0-or-later": tuple(f"{name}{zero} {later}" for name in _GPL for zero in ("", ".0") for later in _LATER),
    "GPL-3.0-only": (*_GPL, *(f"{name}.0" for name in _GPL)),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License v. 2.0", "Mozilla Public License v2.0", "Mozilla Public License 2.0"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0",),
    "CC0-1.0": ("CC0", "Creative Commons Zero 1.0", "Creative Commons Zero v1.0"),
}

#: Words in a fingerprint, and neighbouring fingerprints of which the least is kept: any five words
#: that a text shares with a notice show.
GRAM, WINDOW = 3, 3
#: Words that a copy may have more or fewer than the notice up to any place.
BAND = 12

MATCHES = "array<struct<license:string,coverage:double,matched_words:int,begin:int,end:int>>"

_WORD = regex.compile(r"[\p{L}\p{N}]+")


_GAP = r"[^\p{L}\p{N}]+"


def _phrase(text: str) -> str:
    """The words of a text, lower-cased, with one blank between them."""
    return " ".join(_WORD.findall(text.lower())).replace("licence", "license")


#: The license that each name stands for.
_NAMED = {_phrase(name): license for license, names in NAMES.items() for name in (license, *names)}


def _any(phrases: Iterable[str]) -> str:
    """A pattern for any of the phrases, the longest that fits."""
    longest = sorted(phrases, key=len, reverse=True)
    return "(?:" + "|".join(x.replace("license", "licen[cs]e").replace(" ", _GAP) for x in longest) + ")"


#: A statement holds every word of the name: one word tells many licenses apart.
_STATEMENT = regex.compile(
    rf"\b(?:(?:licen[cs]ed|released|distributed|published|provided|available|shared){_GAP}under|spdx{_GAP}license{_GAP}identifier)"
    rf"(?:{_GAP}the{_GAP}terms{_GAP}(?:and{_GAP}conditions{_GAP})?of)?(?:{_GAP}(?:the|an?))?{_GAP}(?P<name>{_any(_NAMED)})"
    rf"(?:{_GAP}(?:international|universal))?(?:{_GAP}(?:public{_GAP})?licen[cs]e)?(?!\+|-?[\p{{L}}\p{{N}}]|\s+no\s+attribution)",
    regex.IGNORECASE,
)


def _words(text: str) -> np.ndarray:
    words = [word.lower() for word in _WORD.findall(text)]
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def winnowed(words: np.ndarray) -> list[tuple[int, int]]:
    """(fingerprint, place): the least hash of each WINDOW neighbouring word runs."""
    grams = shingle_hashes(words, GRAM)
    if len(words) < GRAM:
        return []
    width = min(WINDOW, len(grams))
    views = np.lib.stride_tricks.sliding_window_view(grams, width)
    places = np.unique(views.argmin(1) + np.arange(len(views)))
    return list(zip(grams[places].tolist(), places.tolist(), strict=True))


def aligned(notice: np.ndarray, words: np.ndarray, shift: int) -> list[tuple[int, int]]:
    """The longest common row of words, as pairs of places, in which word k of the notice lies within
    BAND words of k + `shift` of the text."""
    width = 2 * BAND + 1
    best = np.zeros((len(notice) + 1, width + 1), np.int32)
    same = np.zeros((len(notice), width), bool)
    for k in range(len(notice) - 1, -1, -1):
        places = np.arange(k + shift - BAND, k + shift + BAND + 1)
        inside = (places >= 0) & (places < len(words))
        same[k, inside] = words[places[inside]] == notice[k]
        # Cell j is the text's word k + shift - BAND + j; a row further down it is cell j - 1.
        taken = best[k + 1, :width] + same[k]
        skipped = np.concatenate([[0], best[k + 1, : width - 1]])
        best[k, :width] = np.maximum.accumulate(np.maximum(taken, skipped)[::-1])[::-1]
    pairs, k, j = [], 0, 0
    while k < len(notice) and j < width and best[k, j]:
        if same[k, j] and best[k, j] == best[k + 1, j] + 1:
            pairs.append((k, k + shift - BAND + j))
            k += 1
        elif j + 1 < width and best[k, j] == best[k, j + 1]:
            j += 1
        else:
            k, j = k + 1, j - 1
    return pairs


class NoticeIndex:
    """An inverted index of the notices' fingerprints. Short statements are found for the same licenses."""

    def __init__(self, notices: Mapping[str, str]):
        self.names = set(notices)
        self.notices = [(name, _words(text)) for name, text in notices.items()]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(self.notices):
            for gram, place in winnowed(words):
                self.places.setdefault(gram, []).append((number, place))
        self.grams = np.array(sorted(self.places), np.uint64)

    def find(self, text: str, least: float) -> list[dict]:
        words = _words(text)
        if len(words) < GRAM:
            return []
        grams = shingle_hashes(words, GRAM)
        known = self.grams[np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)] == grams
        shifts: dict[int, list[int]] = {}
        for at in np.flatnonzero(known).tolist():
            for number, place in self.places[int(grams[at])]:
                shifts.setdefault(number, []).append(at - place)
        found = []
        for number, starts in shifts.items():
            name, notice = self.notices[number]
            last = None
            for shift in sorted(starts):
                if last is not None and shift - last <= BAND:
                    continue
                last = shift
                pairs = aligned(notice, words, shift)
                if len(pairs) >= least * len(notice):
                    found.append((len(pairs) / len(notice), len(pairs), pairs[0][1], pairs[-1][1], name))
        spans = [m.span() for m in _WORD.finditer(text)] if found else []
        places = [(coverage, matched, spans[first][0], spans[end][1], name) for coverage, matched, first, end, name in found]
        for m in _STATEMENT.finditer(text):
            name = _NAMED[_phrase(m["name"])]
            if name in self.names:
                places.append((1.0, len(_WORD.findall(m[0])), *m.span(), name))
        kept: list[dict] = []
        for coverage, matched, begin, stop, name in sorted(places, key=lambda x: (-x[1], -x[0], x[2], x[4])):
            if all(stop <= x["begin"] or begin >= x["end"] for x in kept):
                kept.append({"license": name, "coverage": coverage, "matched_words": matched, "begin": begin, "end": stop})
        return sorted(kept, key=lambda x: x["begin"])


@lru_cache(maxsize=4)
def _index(notices: tuple[tuple[str, str], ...]) -> NoticeIndex:
    return NoticeIndex(dict(notices))


def licenses_in(text: Column, notices: Mapping[str, str], least: float = 0.8) -> Column:
    """The license notices that a text holds, in order: (license, coverage, matched_words, begin, end).
    Short statements that name one of these licenses, like "Released under the MIT License", count as well.

    `coverage` is the share of the notice's words that the text has in the same order, `least` or more;
    `begin` and `end` are the places in characters of the first and last of them. Case and punctuation
    don't count. Of notices that overlap, the one with the most words is reported. A text that is null,
    empty or without notices gives an empty array.
    """
    given = tuple(notices.items())

    @F.pandas_udf(MATCHES)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = _index(given)
        for texts in batches:
            yield pd.Series([index.find(text, least) if text else [] for text in texts])

    return find(text)
