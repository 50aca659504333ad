"""Find licence notices inside documents.

Templates and texts are cut into runs of words, and of each few neighbouring
runs only the one with the least hash is kept as a fingerprint (winnowing). An
inverted index from fingerprints to their places in the templates names the
templates a text may hold, and where. There the two are aligned word by word
within a band, which tells how much of the template is there and its span. Words
that tell licences apart, such as names and version numbers, must be the same in both.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.decontaminate import WORD, lower_ascii
from docmart.llm.shingles import PUNCTUATION, shingle_hashes, word_hashes
from docmart.llm.tables import column_type, map_rows

# Licence names and the wording of their notices.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Released under the BSD 3-Clause License."),
    ("BSD", "Released under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("CC0-1.0", "Licensed under CC0."),
    ("CC0-1.0", "This work is licensed under a Creative Commons Zero v1.0 Universal License."),
    ("CC0-1.0", "This work is marked with CC0 1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work."),
    ("Unlicense", "Released under the Unlicense."),
    ("Unlicense", "Licensed under the Unlicense."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
TEMPLATES += [(f"EPL-{version}", "This program and the accompanying materials are made available under the terms of the "
                                 f"Eclipse Public License v{version}") for version in ("1.0", "2.0")]
for short, title, versions in (
    ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("EDL", "Eclipse Distribution License", ("1.0",)),
    ("CPL", "Common Public License", ("1.0",)),
    ("CDDL", "Common Development and Distribution License", ("1.0", "1.1")),
    ("Artistic", "Artistic License", ("1.0", "2.0")),
    ("EUPL", "European Union Public License", ("1.1", "1.2")),
    ("BSL", "Boost Software License", ("1.0",)),
):
    TEMPLATES += [
        (f"{short}-{version}", f"Licensed under the {title}{mark}{version}.") for version in versions for mark in (", version ", " v")
    ]
for short in ("BSD", "ISC", "zlib"):
    TEMPLATES += [(short, f"{verb} under the {short} License.") for verb in ("Released", "Licensed")]
for short, title, versions in (
    ("GPL", "General Public License", ("1", "2", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
):
    # A notice that names its version has more words in common with that one's templates.
    TEMPLATES += [(short, f"Licensed under the GNU {title}.")]
    for version in versions:
        name = f"{short}-{version if '.' in version else version + '.0'}"
        TEMPLATES += [
            (name, f"This work is licensed under the GNU {title}, version {version}."),
            (name, f"Licensed under the GNU {title}, version {version}."),
            (name, f"Licensed under the GNU {title} v{version}."),
            (name, f"Licensed under the {short}v{version}."),
            (name, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   f"{title} as published by the Free Software Foundation, either version {version} of the License, or "
                   "(at your option) any later version."),
        ]
# The parts of a Creative Commons licence, as written in short and in full.
PARTS = {"NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share Alike"), "ND": ("NoDerivatives", "NoDerivs", "No Derivatives")}
for parts, version in product(((), ("SA",), ("NC",), ("ND",), ("NC", "SA"), ("NC", "ND")), ("1.0", "2.0", "2.5", "3.0", "4.0")):
    code = "-".join(("BY", *parts))
    scope = {"3.0": " Unported", "4.0": " International"}.get(version, "")
    TEMPLATES += [(f"CC-{code}-{version}", f"Licensed under CC {code} {version}.")] + [
        (f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {'-'.join(('Attribution', *full))} {version}{scope} License.")
        for full in product(*(PARTS[part] for part in parts))
    ]

# Version numbers tell licences apart, too, where the template has any.
NUMBERS = frozenset(f"{v}{i}" for v in ("", "v") for i in range(10))

RUN, NEIGHBOURS = 3, 2


def winnow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and their word positions. Two texts that share
    ``RUN + NEIGHBOURS - 1`` words in a row share a fingerprint."""
    if len(words) < RUN:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = shingle_hashes(words, RUN)
    if len(hashes) <= NEIGHBOURS:
        return hashes, np.arange(len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, NEIGHBOURS)
    at = np.unique(np.arange(len(windows)) + windows.argmin(1))
    return hashes[at], at


def telling_words(names: list[str], templates: list[list[str]], apart: int = 2) -> frozenset[str]:
    """Words by which the notices of two licences differ that are otherwise alike.

    Such are all but ``apart`` words, versions aside. A word that the other licence
    has in another of its notices tells nothing.
    """
    # Versions of one licence differ by their numbers.
    families = [re.sub(r"-[0-9.]+$", "", name) for name in names]
    vocabulary: dict[str, set[str]] = defaultdict(set)
    for family, words in zip(families, templates):
        vocabulary[family].update(words)
    notices = {(family, frozenset(words) - NUMBERS) for family, words in zip(families, templates)}
    return frozenset(
        word
        for family, words in notices for other, others in notices
        if family != other and len(words ^ others) <= apart
        for word in words - vocabulary[other]
    )


class TemplateIndex:
    """Where each fingerprint stands in the templates."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.words = [WORD.findall(lower_ascii(text)) for _, text in templates]
        telling = telling_words(self.names, self.words)
        self.telling = [telling | NUMBERS if NUMBERS & set(words) else telling for words in self.words]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, (_, text) in enumerate(templates):
            # All runs, not only the winnowed: a template's edge then matches any text's choice.
            for at, h in enumerate(shingle_hashes(word_hashes(text, PUNCTUATION), RUN)):
                self.places[int(h)].append((t, at))
        self.known = np.array(sorted(self.places), np.uint64)

    def candidates(self, text: str | None) -> set[tuple[int, int]]:
        """Templates the text may hold, each with the word it would start at."""
        hashes, at = winnow(word_hashes(text, PUNCTUATION))
        if not len(hashes) or not len(self.known):
            return set()
        slot = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        found = set()
        for i in np.flatnonzero(self.known[slot] == hashes):
            found.update((t, int(at[i]) - place) for t, place in self.places[int(hashes[i])])
        return found


def align(
    template: list[str], words: list[str], start: int, band: int, telling: frozenset[str] = frozenset()
) -> tuple[int, int, int]:
    """Most template words found in order near ``start``, and the first and last
    text word matched. Each may drift by up to ``band`` words. A word of
    ``telling`` may neither be missing from the text nor come on top, and a number
    follows a matched word: one further on is no version."""
    # By the last text word read; -1 is before the text.
    best = {j: (0, 0, 0) for j in range(max(-1, start - band - 1), max(0, min(len(words), start + band)))}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(-1, start + i - band), max(0, min(len(words), start + i + band + 1))):
            options = [best[j]] if j in best and word not in telling else []
            if j - 1 in row and (not row[j - 1][0] or words[j] not in telling):
                options.append(row[j - 1])
            if j >= 0 and words[j] == word and j - 1 in best:
                # Of alignments as good, the one that starts last is the tightest.
                n, first, last = best[j - 1]
                if word not in NUMBERS or not n or -last == j - 1 or words[j - 1] in ("v", "version"):
                    options.append((n + 1, first if n else j, -j))
            if options:
                row[j] = max(options)
        best = row
    n, first, last = max(best.values(), default=(0, 0, 0))
    return n, first, -last


def scan_licenses(index: TemplateIndex, text: str | None, coverage: float, band: int) -> list[tuple[str, float, int, int]]:
    """Name, coverage, start and end of each notice. Of notices that overlap,
    the one with the most matched words stays."""
    starts = index.candidates(text)
    if not starts:
        return []
    found = list(WORD.finditer(lower_ascii(text)))
    words = [m.group() for m in found]
    notices = []
    for t, start in starts:
        n, first, last = align(index.words[t], words, start, band, index.telling[t])
        if n >= coverage * len(index.words[t]):
            notices.append((-n, -n / len(index.words[t]), first, last, index.names[t]))
    taken, kept = [], []
    for n, share, first, last, name in sorted(notices):
        if all(last < a or first > b for a, b in taken):
            taken.append((first, last))
            kept.append((name, -share, found[first].start(), found[last].end()))
    return sorted(kept, key=lambda notice: notice[2])


def find_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    coverage: float = 0.8,
    band: int = 4,
) -> DataFrame:
    """One row per licence notice: ``id_col, license, coverage, start, end``.

    ``coverage`` is the least share of a template's words that must be there, with
    all that tell licences apart; the
    span is in characters, end exclusive. Texts that are null, empty or without a
    notice have no row; repeated rows have theirs each. Other columns are not read.
    """
    templates = TEMPLATES if templates is None else templates

    def make() -> Callable[[pd.DataFrame], pd.DataFrame]:
        index = TemplateIndex(templates)

        def scan(batch: pd.DataFrame) -> pd.DataFrame:
            rows = [
                (doc_id, *notice)
                for doc_id, text in zip(batch["id"], batch["text"]) for notice in scan_licenses(index, text, coverage, band)
            ]
            return pd.DataFrame(rows, columns=["id", "license", "coverage", "start", "end"])

        return scan

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {column_type(docs, id_col)}, license string, coverage double, start long, end long"
    return map_rows(source, make, schema).withColumnRenamed("id", id_col)
