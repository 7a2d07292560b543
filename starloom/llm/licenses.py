"""License texts and notices in documents, found by patience alignment.

Words that occur once in both a passage and a license template are anchors.  The longest run of anchors
in the same order is kept, and the gaps between them are aligned in the same way.  The share of the
template's words that are aligned is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import NOT_ALPHANUMERIC, pieces, scan

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
    "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included "
    "in all copies or substantial portions of the Software.")
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
              "this software without specific prior written permission.")
_BSD_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following acknowledgement: This product "
                    "includes software developed")


def _gnu_templates() -> dict[str, str]:
    found = {}
    for name, kind, version in [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
                                ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]:
        program = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
        found |= {
            f"{name} notice": f"This work is licensed under the GNU {kind} Public License, version {version}.",
            f"{name}-or-later notice": f"This work is licensed under the GNU {kind} Public License, version {version} or later.",
            f"{name}-only": f"{program} version {version} as published by the Free Software Foundation.",
            f"{name}-or-later": f"{program} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        }
    return found


def _creative_commons_templates() -> dict[str, str]:
    found = {}
    for kind, words in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{kind}-{version} notice"] = f"Licensed under CC {kind} {version}."
            found[f"CC-{kind}-{version}"] = f"This work is licensed under a Creative Commons {words} {version} License."
    return found


#: Names with the wording of license texts and of the notices that point to them.
TEMPLATES = {
    "MIT": _MIT_GRANT,
    "MIT notice": "Released under the MIT License.",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_NAMES}",
    "BSD-4-Clause": f"{_BSD_CONDITIONS} {_BSD_ADVERTISING} {_BSD_NAMES}",
    "BSD notice": "Released under the BSD License.",
    "BSD-2-Clause notice": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause notice": "Released under the BSD 3-Clause License.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies.",
    "ISC notice": "Released under the ISC License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
                  "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
               "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "MPL-2.0 notice": "Licensed under the Mozilla Public License, version 2.0.",
    "EPL-2.0 notice": "Licensed under the Eclipse Public License, version 2.0.",
    "BSL-1.0 notice": "Distributed under the Boost Software License, Version 1.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
                 "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
                 "non-commercial",
    **_gnu_templates(),
    **_creative_commons_templates(),
}
#: Words that tell a license from its relatives.
VARIANT_WORDS = ("mit bsd isc apache mozilla eclipse boost gnu general lesser library affero clause later cc creative by nc nd sa attribution noncommercial "
                 "noderivatives noderivs sharealike no modified 0 1 2 3 4 5")


def aligned(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, rising in both sequences."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        ours, theirs = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {template[k]: k for k in range(b, b_end) if theirs[template[k]] == 1}
        anchors = _longest_rising([(k, place[text[k]]) for k in range(a, a_end) if text[k] in place and ours[text[k]] == 1])
        pairs += anchors
        if anchors:
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second numbers rise, by patience sorting."""
    tops: list[int] = []
    heads: list[int] = []
    before: list[int] = []
    for k, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(heads[pile - 1] if pile else -1)
        tops[pile:pile + 1], heads[pile:pile + 1] = [value], [k]
    found, k = [], heads[-1] if heads else -1
    while k >= 0:
        found.append(pairs[k])
        k = before[k]
    return found[::-1]


class _Template:
    """A template as numbers of words; ``variants`` tells for each number whether it is a variant word."""

    def __init__(self, words: np.ndarray, variants: np.ndarray, coverage: float):
        self.words, self.variants = words.tolist(), variants
        self.vocabulary = np.unique(words)
        self.own = np.zeros(len(variants), dtype=bool)
        self.own[words] = True
        self.keys = self.vocabulary[variants[self.vocabulary]]
        self.need, self.most = max(1, int(np.ceil(coverage * len(words)))), len(words) * 3 // 2 + 1

    def align(self, passage: np.ndarray) -> list[tuple[int, int]]:
        """The aligned positions, or none if too few words align or the passage names a relative of the license."""
        if np.isin(self.vocabulary, passage).sum() < self.need - (len(self.words) - len(self.vocabulary)):
            return []
        pairs = aligned(passage.tolist(), self.words)
        if len(pairs) < self.need:
            return []
        if len(self.keys):
            theirs = passage[pairs[0][0]:pairs[-1][0] + 1]
            named = theirs[np.argmax(np.isin(theirs, self.keys)):]
            if not np.array_equal(np.unique(named[self.variants[named]]), self.keys):
                return []
        return pairs

    def spans(self, places: np.ndarray, numbers: np.ndarray, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first word, last word, aligned words) of passages that cover the template well enough.

        A passage may be half as long again as the template.  Only stretches that hold enough of the template's words are aligned.
        Common words before a license may open a passage that ends inside it, so of overlapping passages the best is taken.
        """
        hits = places[self.own[numbers]]
        if len(hits) < self.need:
            return
        near = hits[np.flatnonzero(hits[self.need - 1:] - hits[:len(hits) - self.need + 1] < self.most)]
        ends = np.minimum(first[np.searchsorted(first, near, "right")], near + self.most) if len(near) else near
        best: tuple[int, int, int] | None = None
        reach = after = -1  # the last word of the first of the overlapping passages, and of the last one taken
        for start, end in zip(near.tolist(), ends.tolist()):
            if best and start > reach:
                yield best
                best, after = None, best[1]
            if start <= after or best and best[2] == len(self.words) == best[1] - best[0] + 1:
                continue
            pairs = self.align(words[start:end])
            if pairs and pairs[0][0] >= self.need:  # a less complete passage may stand right before
                pairs = self.align(words[start:start + pairs[0][0]]) or pairs
            if pairs:
                found = (start + pairs[0][0], start + pairs[-1][0], len(pairs))
                if best is None:
                    best, reach = found, found[1]
                elif found[0] <= reach and (found[2], found[0] - found[1]) > (best[2], best[0] - best[1]):
                    best = found
        if best:
            yield best


def _found(templates: dict[str, str], coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(templates)
        hashes = [scan(pa.array([text]), NOT_ALPHANUMERIC).hashes for text in (*templates.values(), VARIANT_WORDS)]
        vocabulary = np.unique(np.concatenate(hashes))
        other = len(vocabulary)  # the number of every word that no template has
        variants = np.isin(np.arange(other + 1), np.searchsorted(vocabulary, hashes[-1]))
        known = [_Template(np.searchsorted(vocabulary, h), variants, coverage) for h in hashes[:-1]]
        for batch in batches:
            for at, texts in pieces(batch.column(1)):
                words = scan(texts, NOT_ALPHANUMERIC)
                numbers = np.searchsorted(vocabulary, words.hashes)
                numbers[vocabulary[np.minimum(numbers, other - 1)] != words.hashes] = other
                places = np.flatnonzero(numbers < other)
                there = np.bincount(numbers, minlength=other + 1) > 0
                spans = [(n, a, b, k) for k, template in enumerate(known) if there[template.keys].all()
                         for a, b, n in template.spans(places, numbers[places], numbers, words.first)]
                spans.sort(key=lambda s: (-s[0], -s[0] / len(known[s[3]].words), s[1], s[3]))
                taken: list[tuple[int, int]] = []
                rows = []
                for n, a, b, k in spans:  # of overlapping passages the one with the most aligned words counts
                    if all(b < c or d < a for c, d in taken):
                        taken.append((a, b))
                        row = int(np.searchsorted(words.first, a, "right")) - 1
                        rows.append((row, names[k], n / len(known[k].words), a, b))
                text_start = np.concatenate([[0], np.cumsum([len(t or "") for t in texts.cast(pa.binary()).to_pylist()])]) if rows else [0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)).take(pa.array([r[0] for r in rows], pa.int64())), pa.array([r[1] for r in rows], pa.string()),
                     pa.array([r[2] for r in rows], pa.float64()), pa.array([int(words.starts[r[3]] - text_start[r[0]]) for r in rows], pa.int64()),
                     pa.array([int(words.ends[r[4]] - text_start[r[0]]) for r in rows], pa.int64())],
                    names=["id", "license", "coverage", "start_byte", "end_byte"])
    return run


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = 0.8, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per license passage: identity, license, coverage, start_byte, end_byte.

    Words are runs of letters and digits, without regard to the case of A-Z.  A passage counts if at least ``coverage`` of the template's words align
    and, from the license's name on, it has the same ``VARIANT_WORDS`` as the template; the byte range lies in the text's UTF-8 form.  A document may have several passages or none; null and empty texts have none.  Repeated rows are reported each.
    """
    source = docs.select(F.col(identity).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(_found(templates or TEMPLATES, coverage), f"id {kind}, license string, coverage double, start_byte long, end_byte long")
    return found.withColumnRenamed("id", identity)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every license text and notice in the documents, with the share of its wording that is there."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
