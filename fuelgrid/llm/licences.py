"""Finds licence notices in documents by the Dice coefficient of word bigrams.

A notice may stand in a line or paragraph of its own, fill the whole text, or share its line with other
words. So lines, paragraphs, the whole text and every window of a template's length are compared with
the templates. The Dice coefficient 2 * common / (a + b) can only reach a threshold t if the two share
t / (2 - t) of the template's bigrams; most texts share fewer with every template and end there.

Licences quote and resemble each other, so each bigram of a text speaks for one licence only: that of
the closest and largest match.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_DICE = 0.8

#: Licence notices by SPDX identifier. Version numbers are words like any other.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ),
    "ISC": ("Released under the ISC License.", "Licensed under the ISC License."),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", "Licensed under the BSD 2-Clause License."),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", "Licensed under the BSD 3-Clause License."),
    "MPL-1.1": (
        "Licensed under the Mozilla Public License, Version 1.1.",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may '
        "not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.mozilla.org/MPL/",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "EPL-1.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License v1.0 which accompanies this distribution, and is available at "
        "http://www.eclipse.org/legal/epl-v10.html",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "OFL-1.1": ("This Font Software is licensed under the SIL Open Font License, Version 1.1.",),
    "Unlicense": (
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "This work is licensed under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
    ),
}

#: Identifier, name and version of the GNU licences.
_GNU = (
    ("GPL-1.0", "", "1"), ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"),
    ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"),
)
_GNU_NOTICES = (
    "This work is licensed under the GNU {}General Public License, version {}.",
    "Licensed under the GNU {}General Public License v{}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version.",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {}General "
    "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
    "option) any later version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General "
    "Public License version {} as published by the Free Software Foundation.",
)

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

#: What the Affero licence has in place of section 13 of the GPL.
_REMOTE_USE = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network (if your version supports such interaction) an
opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software. This
Corresponding Source shall include the Corresponding Source for any work covered by version 3 of the GNU General Public
License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work
licensed under version 3 of the GNU General Public License into a single combined work, and to convey the resulting
work. The terms of this License will continue to apply to the part which is the covered work, but the work with which it
is combined will remain governed by version 3 of the GNU General Public License.

  """


@cache
def standard_templates() -> dict[str, tuple[str, ...]]:
    """Notices and full texts of common licences by SPDX identifier."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for name, kind, version in _GNU:
        found[name] = [notice.format(kind, version) for notice in _GNU_NOTICES]
    for kind, title in _CREATIVE_COMMONS.items():
        for version, scope in _CREATIVE_COMMONS_VERSIONS.items():
            found[f"CC-{kind}-{version}"] = [
                f"Licensed under CC {kind} {version}.",
                f"This work is licensed under a Creative Commons {title} {version} {scope} License.",
            ]
    for file in resources.files(__package__).joinpath("licence_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    # The texts of these two differ from a stored one in few places.
    before, _, rest = found["GPL-3.0"][-1].partition("13. Use with the GNU Affero General Public License.")
    after = rest[rest.index("14. Revised Versions") :]
    before, after = (re.sub(r"GNU(\s+)General", r"GNU Affero\1General", re.sub("GNU GENERAL", "GNU AFFERO GENERAL", x)) for x in (before, after))
    found["AGPL-3.0"].append(before + _REMOTE_USE + after)
    found["BSD-3-Clause"].append(found["BSD-2-Clause"][-1].replace("THIS SOFTWARE IS PROVIDED", (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.\n\nTHIS SOFTWARE IS PROVIDED"
    ), 1))
    return {name: tuple(texts) for name, texts in found.items()}


def word_pairs(text: str) -> list[tuple[str, str]]:
    """Pairs of neighbouring words, without case and punctuation."""
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


class Templates:
    """Licence templates, and for each known bigram the templates that have it."""

    def __init__(self, texts: Mapping[str, Iterable[str]]) -> None:
        listed = [(name, word_pairs(text)) for name, ts in texts.items() for text in ts]
        listed = [x for x in listed if x[1]]
        listed.sort(key=lambda x: (len(set(x[1])), x[0]))
        self.names = [name for name, _ in listed]
        self.lengths = [len(pairs) for _, pairs in listed]
        self.sizes = [len(set(pairs)) for _, pairs in listed]
        self.least = np.array([math.ceil(n * LEAST_DICE / (2 - LEAST_DICE) - 1e-9) for n in self.sizes])
        self.rows = {pair: i for i, pair in enumerate(dict.fromkeys(p for _, pairs in listed for p in pairs))}
        self.has = np.zeros((len(self.rows), len(listed)), dtype=bool)
        for t, (_, pairs) in enumerate(listed):
            self.has[[self.rows[p] for p in pairs], t] = True

    def scan(self, text: str) -> dict[str, float]:
        """The licences with a notice in the text, with their best Dice coefficient."""
        pairs = word_pairs(text)
        known = [self.rows[p] for p in self.rows.keys() & set(pairs)]
        near = np.flatnonzero(self.has[known].sum(axis=0) >= self.least) if known else ()
        if not len(near):
            return {}
        rows = np.array([self.rows.get(p, -1) for p in pairs])
        last, earlier = {}, np.empty(len(pairs), dtype=np.int64)  # where each bigram stood before
        for i, pair in enumerate(pairs):
            earlier[i] = last.get(pair, -1)
            last[pair] = i
        parts = _parts(text, len(pairs))
        matches = []
        for t in near:
            shared = (rows >= 0) & self.has[rows, t]
            for dice, start, stop in self._matches(t, shared, earlier, parts):
                matches.append((-dice * np.count_nonzero(shared[start:stop]), self.sizes[t], self.names[t], dice, start, stop, shared))
        found: dict[str, float] = {}
        owner = np.full(len(pairs), -1)
        for _, _, name, dice, start, stop, shared in sorted(matches, key=lambda m: m[:6]):
            own = self.names.index(name)
            owners = owner[start:stop][shared[start:stop]]
            if 2 * np.count_nonzero((owners >= 0) & (owners != own)) > len(owners):
                continue
            owner[start:stop][shared[start:stop] & (owner[start:stop] < 0)] = own
            found[name] = max(dice, found.get(name, 0))
        return found

    def _matches(self, t: int, shared: np.ndarray, earlier: np.ndarray, parts: list[tuple[int, int]]) -> Iterator[tuple[float, int, int]]:
        """(dice, start, stop) of the parts and windows that are similar enough to a template."""
        size, length = self.sizes[t], self.lengths[t]
        before = np.append(0, np.cumsum(shared))
        for start, stop in parts:
            if before[stop] - before[start] >= self.least[t]:
                new = earlier[start:stop] < start
                dice = 2 * np.count_nonzero(new & shared[start:stop]) / (size + np.count_nonzero(new))
                if dice >= LEAST_DICE:
                    yield float(dice), start, stop
        if length >= len(shared):
            return
        dice = 2 * _distinct(np.flatnonzero(shared), earlier, length) / (size + _distinct(np.arange(len(shared)), earlier, length))
        while dice[start := int(dice.argmax())] >= LEAST_DICE:
            yield float(dice[start]), start, start + length
            dice[max(0, start - length // 2) : start + length // 2 + 1] = 0


def _distinct(places: np.ndarray, earlier: np.ndarray, length: int) -> np.ndarray:
    """How many different bigrams of those at `places` each window of a length holds."""
    windows = len(earlier) - length + 1
    first = np.maximum(np.maximum(earlier[places], places - length) + 1, 0)
    final = np.minimum(places, windows - 1)
    held = first <= final
    steps = np.bincount(first[held], minlength=windows + 1) - np.bincount(final[held] + 1, minlength=windows + 1)
    return np.cumsum(steps)[:windows]


def _parts(text: str, n_pairs: int) -> list[tuple[int, int]]:
    """The lines, the paragraphs and the whole text, as ranges of bigrams."""
    found, at, paragraph = {(0, n_pairs)}, 0, 0
    for line in text.lower().split("\n"):
        start, at = at, at + len(re.findall(r"[^\W_]+", line))
        found.add((start, at - 1))
        if not line.strip():
            found.add((paragraph, at - 1))
            paragraph = at
    found.add((paragraph, at - 1))
    return sorted(x for x in found if x[0] < x[1])


def find_licences(docs: DataFrame, templates: Mapping[str, Iterable[str]] | None = None, id_col: str = "doc_id") -> DataFrame:
    """(id, licence, dice) for each licence notice found in a document, once per licence.

    Without `templates`, the standard ones are used. Null and empty texts have no notice. Repeated rows
    are each reported.
    """
    known = Templates(standard_templates() if templates is None else templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, names, scores = [], [], []
            for i, text in enumerate(batch.column(1)):
                for name, dice in sorted(known.scan(text.as_py() or "").items()):
                    rows.append(i)
                    names.append(name)
                    scores.append(dice)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[id_col, "licence", "dice"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), "text").mapInArrow(scan, f"`{id_col}` {kind}, licence string, dice double")


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in the `documents` table of a folder."""
    return find_licences(spark.read.parquet(f"{source_dir}/documents.parquet"))
