"""License notices and license texts inside documents.

An inverted index from fingerprint to template and place picks candidates: all words and word
groups of a document are looked up in it. Long templates are indexed by all their word groups;
short ones by single words, one more than a find may lack, so that every find has one of them.
Around each hit, the template's words are aligned with the document's in a narrow band, which
allows words to be changed, left out or put in. The result is how much of the template is
there, and where.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlink.llm.words import Words, blocks, mix, powers, text_bytes, text_or_empty, without

GROUP = 3
SHORT = 16
BAND = 8
MIN_COVERAGE = 0.8
RESULT = ("license", "coverage", "span_start", "span_end")

TEMPLATES = {
    "MIT notice": "Released under the MIT License",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer.""",
    "Apache-2.0": """you may not use this file except in compliance with the License. You may obtain a
copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "GPL": """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.""",
}
"""Wording of common licenses and of the notices that refer to them."""


def word_groups(codes: np.ndarray) -> np.ndarray:
    """A hash for each group of neighbouring words."""
    weights = mix(powers(0xD1342543DE82EF95, GROUP))
    n = max(len(codes) - GROUP + 1, 0)
    return mix(sum((codes[k : k + n] * weights[k] for k in range(GROUP)), np.zeros(n, np.uint64)))


def rare_places(lengths: np.ndarray, min_coverage: float) -> list[int]:
    """Places of a template's longest words, one more than a find may lack."""
    lacking = sum(m >= min_coverage * len(lengths) for m in range(len(lengths)))
    return np.argsort(-lengths, kind="stable")[: lacking + 1].tolist()


def align(template: list[int], words: list[int], start: int, free: int) -> tuple[int, int, int]:
    """Align a template with words from about ``start`` on, but none before ``free``.

    Returns how many template words are matched in order, and the first and last word of
    the match. Word i of the template may lie up to BAND places off its own.
    """
    none = (0.0, 0, -1, -1)
    row = [none] * (2 * BAND + 2)
    best = none
    for i, word in enumerate(template):
        new = [none] * (2 * BAND + 2)
        for k in range(2 * BAND + 1):
            j = start + i + k - BAND
            if not free <= j < len(words):
                continue
            score, matched, first, last = row[k]
            if words[j] == word:
                take = (score + 1, matched + 1, j if first < 0 else first, j)
            else:
                take = (score - 0.5, matched, first, last)
            left, up = (new[k - 1] if k else none), row[k + 1]
            new[k] = max(take, (left[0] - 0.5, *left[1:]), (up[0] - 0.5, *up[1:]), none, key=lambda cell: cell[0])
            best = max(best, new[k], key=lambda cell: cell[0])
        row = new
    return best[1:]


def scan_licenses(
    docs: DataFrame, templates: dict[str, str] = TEMPLATES, min_coverage: float = MIN_COVERAGE, text: str = "text"
) -> DataFrame:
    """Find every place where at least ``min_coverage`` of a template's words occur in order.

    Returns a row for each find: the document's columns but the text, with license (name of
    the template), coverage (0 to 1) and its first and last character, span_start and span_end
    (end exclusive). Input columns with one of these names are replaced. Case, blanks and
    ASCII punctuation do not matter. Null, empty and clean texts give no row, repeated rows
    each give theirs, and an empty table gives an empty one.
    """
    names = list(templates)
    patterns = Words.of(pa.array(list(templates.values())), marks_part=True)
    codes = patterns.hashes()
    forms = [codes[a:b] for a, b in zip(patterns.first[:-1], patterns.first[1:])]
    lengths = patterns.ends - patterns.starts
    by_word: dict[int, list[tuple[int, int]]] = {}
    by_group: dict[int, list[tuple[int, int]]] = {}
    for t, form in enumerate(forms):
        if len(form) <= SHORT:
            for place in rare_places(lengths[patterns.first[t] : patterns.first[t + 1]], min_coverage):
                by_word.setdefault(int(form[place]), []).append((t, place))
        else:
            for place, group in enumerate(word_groups(form).tolist()):
                by_group.setdefault(group, []).append((t, place))
    word_prints, group_prints = (np.array(sorted(index), np.uint64) for index in (by_word, by_group))
    forms = [form.tolist() for form in forms]

    def finds(words: Words, codes: np.ndarray, a: int, b: int, hits: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        own, groups, seen = codes[a:b].tolist(), word_groups(codes[a:b]).tolist(), {}
        for hit in hits.tolist():
            for t, place in by_word.get(own[hit], []) + (by_group.get(groups[hit], []) if hit < len(groups) else []):
                free = seen.get(t, 0)
                if hit < free:
                    continue
                matched, first, last = align(forms[t], own, hit - place, free)
                if matched >= min_coverage * len(forms[t]):
                    matched, first, last = max((matched, first, last), align(forms[t], own, first, free), key=lambda found: found[0])
                    seen[t] = last + 1
                    yield t, matched / len(forms[t]), int(words.starts[a + first]), int(words.ends[a + last])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words.of(block.column("text"), marks_part=True)
            codes, marks = words.hashes(), text_bytes(block.column("text"))[1]
            hits = np.union1d(np.flatnonzero(np.isin(codes, word_prints)), np.flatnonzero(np.isin(word_groups(codes), group_prints)))
            rows, found = [], []
            for d in np.unique(words.text_of[hits]).tolist():
                a, b = words.first[d], words.first[d + 1]
                text, begin = block.column("text")[d].as_py().encode(), int(marks[d])
                for t, coverage, start, end in finds(words, codes, a, b, hits[(hits >= a) & (hits < b)] - a):
                    rows.append(d)
                    found.append((names[t], coverage, len(text[: start - begin].decode()), len(text[: end - begin].decode())))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*found) if found else [[]] * 4, (pa.string(), pa.float64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([block.column("row").take(pa.array(rows, pa.int64())), *columns], ["row", *RESULT])

    docs = without(docs, RESULT)
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*rest, F.lit(0).alias("_")).alias("row"), text_or_empty(text).alias("text"))
    kinds = rows.select("row").schema.add("license", "string").add("coverage", "double").add("span_start", "long").add("span_end", "long")
    return rows.mapInArrow(scan, kinds).select("row.*", *RESULT).drop("_")

