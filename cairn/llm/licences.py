"""Find licence texts and notices in documents by the Dice coefficient of word bigrams.

A template is compared with the stretch of its own length that begins at each word. Texts and
templates are normalised to lower-case words without punctuation. A stretch that begins before a
bigram foreign to the template is never better than the one that begins a word later, so only those
that begin with one of its bigrams count. Of these, one that the end of the text leaves too short, or
that holds too few of the template's bigrams, can't reach the threshold and is never compared.

Licences of one family differ in a word or a number, which hardly changes the coefficient. So a
stretch must also name the template's version and agree with it in the words that tell such licences
apart. Where matches overlap, the one that covers most of the text counts.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cairn.llm.words import ALPHANUMERIC, Words, annotate, hash_runs, lists

# Words that tell the licences of a family apart.
DISTINGUISHING = ["lesser", "affero", "endorse", "noncommercial", "sharealike", "noderivatives", "noderivs", "nc", "sa", "nd"]

_GNU = {"GPL": ("General", ["2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)

# Notices and short licences by SPDX identifier, as their publishers word them.
_WORDED = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required "
        'by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "BSD-2-Clause": (_BSD, "Licensed under the BSD 2-Clause License."),
    "BSD-3-Clause": (
        _BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "Licensed under the BSD 3-Clause License.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Licensed under CC0 1.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
    "all-rights-reserved": ("All rights reserved.",),
}


def _templates() -> dict[str, tuple[str, ...]]:
    """The notices above, those that a family words alike for each of its licences, and SPDX tags."""
    found = dict(_WORDED)
    for short, (name, versions) in _GNU.items():
        for v in versions:
            found[f"{short}-{v if '.' in v else v + '.0'}"] = (
                f"This work is licensed under the GNU {name} Public License, version {v}.",
                f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as "
                f"published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version.")
    for code, name in _COMMONS.items():
        for v, edition in _COMMONS_VERSIONS.items():
            found[f"CC-{code}-{v}"] = (
                f"Licensed under CC {code} {v}.", f"This work is licensed under a Creative Commons {name} {v} {edition} License.")
    return {name: texts if name == "all-rights-reserved" else (*texts, f"SPDX-License-Identifier: {name}") for name, texts in found.items()}


TEMPLATES = _templates()


def _word_hashes(words: list[str]) -> np.ndarray:
    return Words(pa.array(words), ALPHANUMERIC).hashes()


class LicenceTemplates:
    """Templates as counted word bigrams, and the bounds that rule stretches out."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], threshold: float):
        self.names = [name for name, texts in templates.items() for _ in texts]
        words = Words(pa.array([t for texts in templates.values() for t in texts], pa.string()), ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        self.threshold, self.words = threshold, words.counts.tolist()
        self.bigrams = [Counter(hash_runs(hashes[a:b], 2).tolist()) for a, b in zip(words.first, words.first[1:], strict=False)]
        self.known = [np.array(sorted(b), np.uint64) for b in self.bigrams]
        self.every = np.unique(np.concatenate(self.known)) if self.known else np.zeros(0, np.uint64)
        self.tellers = np.sort(_word_hashes(DISTINGUISHING))
        self.numbers = np.sort(_word_hashes([str(k) for k in range(100)]))
        # a version is compared where the licence's name has one
        self.compared = [np.concatenate((self.tellers, self.numbers)) if re.search(r"\d\.\d", name) else self.tellers for name in self.names]
        self.marks = [set(hashes[a:b][np.isin(hashes[a:b], own)].tolist())
                      for a, b, own in zip(words.first, words.first[1:], self.compared, strict=False)]

    def _matches(self, words: Words) -> list[tuple[int, int, float, int, int, str]]:
        """All stretches that match a template: text, minus the common bigrams, minus the score, start, end and name."""
        hashes = words.hashes()
        runs = hash_runs(hashes, 2)
        if len(runs):
            runs[words.text[1:] != words.text[:-1]] = 0
        met = np.flatnonzero(np.isin(runs, self.every))
        present = set(np.unique(runs[met]).tolist())
        found = []
        for name, size, bigrams, known, compared, marks in zip(
                self.names, self.words, self.bigrams, self.known, self.compared, self.marks, strict=True):
            total = bigrams.total()
            if not total or sum(n for b, n in bigrams.items() if b in present) < self.threshold * total / 2:
                continue
            hits = met[np.isin(runs[met], known)]
            ends = np.minimum(hits + size, words.first[words.text[hits] + 1])
            own = ends - hits - 1
            common = np.searchsorted(hits, ends - 1) - np.arange(len(hits))
            likely = 2 * np.minimum(np.minimum(own, total), common) >= self.threshold * (own + total)
            for start, end in zip(hits[likely].tolist(), ends[likely].tolist(), strict=True):
                shared = (Counter(runs[start : end - 1].tolist()) & bigrams).total()
                score = 2 * shared / (end - start - 1 + total)
                stretch = hashes[start:end]
                if score >= self.threshold and set(stretch[np.isin(stretch, compared)].tolist()) == marks:
                    found.append((int(words.text[start]), -shared, -score, start, end, name))
        return found

    def scan(self, texts: pa.Array) -> list[pa.Array]:
        words = Words(texts, ALPHANUMERIC, lower=True)
        best: dict[tuple[int, str], tuple[float, int]] = {}
        taken: list[tuple[int, int]] = []
        for text, _, score, start, end, name in sorted(self._matches(words)):
            at = bisect(taken, (start, end))
            if (at and taken[at - 1][1] > start) or (at < len(taken) and taken[at][0] < end):
                continue
            taken.insert(at, (start, end))
            match = score, int(start - words.first[text])
            best[text, name] = min(match, best.get((text, name), match))
        rows = sorted(best)
        matches = pa.StructArray.from_arrays([
            pa.array([name for _, name in rows], pa.string()), pa.array([-best[r][0] for r in rows], pa.float64()),
            pa.array([best[r][1] for r in rows], pa.int64())], ["licence", "score", "word"])
        return [lists(np.bincount(np.array([t for t, _ in rows], np.int64), minlength=len(texts)), matches)]


def find_licences(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, threshold: float = 0.8,
                  text: str = "text") -> DataFrame:
    """Add ``licences``: each licence that a text holds, by name, with its best ``score`` and the
    place of its first ``word``. Of equal scores the earliest counts. Matches of different templates
    that overlap are one, of which the longest is reported. A null or empty text, or one
    without words, holds none. An input column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(LicenceTemplates(templates, threshold))
    return annotate(docs, "licences array<struct<licence: string, score: double, word: bigint>>",
                    lambda: lambda part: shared.value.scan(part.column(text)), text)
