"""Licence statements in documents, found by how well each licence's usual wording compresses a passage.

Blocks of text around words that hint at a licence are compressed with the wording of every licence as
a raw dictionary. The licences are ranked by the bytes that this saves, and going down the ranking their
notices are compared with the text word by word, which confirms them or not.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import product

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Wording of licence notices and clauses by SPDX identifier. The words in braces tell the licence from others.
NOTICES = [
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, {WITHOUT WARRANTIES OR CONDITIONS} OF ANY KIND, either express or implied."),
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "{Permission is hereby granted}, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, {subject to the following conditions}:"),
    ("BSD-3-Clause", "{Redistribution and use} in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-3.0-only", "This work is licensed under the {GNU General Public License, version 3}."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published by the Free Software Foundation, either {version 3 of the License, or (at your option) any later version}."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("CC-BY-4.0", "This work is licensed under a {Creative Commons Attribution 4.0} International License."),
    ("MIT-0", "{Permission is hereby granted}, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is {furnished to do so. THE SOFTWARE IS PROVIDED}"),
    ("BSD-2-Clause", "{Redistribution and use} in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials {provided with the distribution. THIS SOFTWARE IS PROVIDED}"),
    ("ISC", "{Permission to use}, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, {provided that the above copyright notice} and this permission notice appear in all copies."),
    ("0BSD", "{Permission to use}, copy, modify, and/or distribute this software for any purpose with or without fee {is hereby granted. THE SOFTWARE IS PROVIDED}"),
    ("BSL-1.0", "{Permission is hereby granted}, free of charge, to any {person or organization} obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software"),
    ("Zlib", "{Permission is granted to anyone to use this software for any purpose}, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "{This is free and unencumbered software} released into the public domain."),
]
# Names of licences as notices give them. A name without the variant or version does not tell which licence it is.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause", "0BSD"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0", "Creative Commons Zero v1.0", "Creative Commons CC0 1.0"],
} | {
    f"{short}-{version}": [f"{long} Public License{between}{version}" for between in (", v. ", ", version ", " v", " ")] + [f"{short} {version}", f"{short} v{version}"]
    for short, long, versions in (("MPL", "Mozilla", ("1.1", "2.0")), ("EPL", "Eclipse", ("1.0", "2.0"))) for version in versions
}
_FRAMES = ["under", "under the", "under a", "under the terms of the", "Licensed under", "Licensed under the", "Released under the", "This work is licensed under the"]
_LATER = ["or later", "or newer", "or any later version", "or (at your option) any later version"]


def _creative_commons() -> Iterator[tuple[str, list[str]]]:
    words = {"BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share Alike"], "ND": ["NoDerivatives", "NoDerivs"]}
    for parts in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        long = ["-".join(spelled) for spelled in product(*[words[part] for part in parts.split("-")])]
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield f"CC-{parts}-{version}", [f"{name} {version}" for name in (f"CC {parts}", *[f"Creative Commons {spelled}" for spelled in long])]


def _gnu() -> Iterator[tuple[str, list[str]]]:
    for short, kind, versions in (("GPL", "", ("2.0", "3.0")), ("LGPL", "Lesser ", ("2.1", "3.0")), ("AGPL", "Affero ", ("3.0",))):
        for version in versions:
            spelled = {version, version.removesuffix(".0")}
            names = [f"{name}{between}{v}" for name in (f"GNU {kind}General Public License", short, f"GNU {short}") for between in (" version ", " v", " ") for v in spelled]
            names += [f"{name}v{v}" for name in (short, f"GNU {short}") for v in spelled]
            yield f"{short}-{version}-only", [*names, *[f"{name} only" for name in names]]
            yield f"{short}-{version}-or-later", [f"{name}+" for name in names] + [f"{name} {later}" for name in names for later in _LATER]


def _program_notices() -> Iterator[tuple[str, str]]:
    """The notice that GNU licences ask programs to carry, with and without later versions."""
    for short, kind, version in (("GPL", "", "2"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3"), ("GPL", "", "3")):
        start = f"you can redistribute it and/or modify it under the terms of the {{GNU {kind}General Public License}} as published by the Free Software Foundation"
        number = version if "." in version else f"{version}.0"
        yield f"{short}-{number}-or-later", f"This program is free software: {start}, either {{version {version} of the License, or (at your option) any later version}}."
        yield f"{short}-{number}-only", f"This program is free software: {start}, {{version {version} of the License}}."


def _templates() -> Iterator[tuple[str, str]]:
    yield from NOTICES
    yield from _program_notices()
    for licence, names in [*NAMES.items(), *_creative_commons(), *_gnu()]:
        yield from ((licence, f"{{{label}: {licence}}}") for label in ("SPDX-License-Identifier", "License"))
        yield from ((licence, f"{frame} {{{name}}}") for name in names for frame in _FRAMES)


TEMPLATES = list(_templates())
# The first words in braces of every template hold one of these, so a text without them states no licence.
CUES = (
    r"(?i)licen[cs]e|gpl|[me]pl[\W_]|bsd|apache|mit[\W_]+0|cc[\W_]+by|cc0|creative[\W_]+commons|permission[\W_]+(?:is|to)[\W_]"
    r"|redistribution[\W_]+and|without[\W_]+warranties|free[\W_]+and[\W_]+unencumbered"
)
# Words of a block before and after its hints, and the most words between its first and last hint.
BEFORE, AFTER, LONGEST = 12, 24, 96
# The compression level that finds the shortest repeats, down to three bytes.
LEVEL = 19
# What turns a statement into its opposite, at most one word before it.
_NEGATED = re.compile(r"(?i)(?:\b(?:not|never|no|nor)|n['\u2019]t)(?:\s+[^\W_]+)?\s+$")
# A word without the marks around it; marks alone (bullets, table bars, comment signs) are no words.
_WORD = re.compile(r"([^\W_]+(?:\.[^\W_]+)*\+?)[.:]?")


def _words(text: str) -> list[str]:
    return [_key(m[1]) for m in _WORD.finditer(text)]


def _key(word: str) -> str:
    return word.lower().replace("licence", "license")


def _common(a: list[str], b: list[str]) -> list[list[int]]:
    """Length of the longest common subsequence of every start of ``a`` with every start of ``b``."""
    table = [[0] * (len(b) + 1)]
    for x in a:
        above, row = table[-1], [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
        table.append(row)
    return table


def _differences(a: list[str], b: list[str]) -> tuple[list[int], list[int]]:
    """Places in ``a`` and in ``b`` outside a longest common subsequence."""
    table, i, j = _common(a, b), len(a), len(b)
    missing, added = [], []
    while i or j:
        if i and j and a[i - 1] == b[j - 1]:
            i, j = i - 1, j - 1
        elif j and (not i or table[i][j - 1] >= table[i - 1][j]):
            j -= 1
            added.append(j)
        else:
            i -= 1
            missing.append(i)
    return missing[::-1], added[::-1]


class Template:
    """A notice, cut at the first of the phrases that name its licence."""

    def __init__(self, name: str, text: str, most_changed: float):
        self.name, self.text = name, re.sub(r"[{}]", "", text)
        self.shown, self.words = [m[1] for m in _WORD.finditer(self.text)], _words(self.text)
        self.phrases = [tuple(_words(p)) for p in re.findall(r"{(.*?)}", text)]
        if not self.phrases or not all(self.phrases):
            raise ValueError(f"no words in braces name the licence: {text!r}")
        self.at = len(_words(text[: text.index("{")]))
        self.before, self.after = self.words[: self.at][::-1], self.words[self.at + len(self.phrases[0]) :]
        self.most = int(most_changed * len(self.words) + 1e-9)
        # "License: MIT" is a label, "license mit" may be anything.
        self.label = ":" in re.search(r"{(.*?)}", text)[1]

    def fit(self, words: list[str], at: int) -> tuple[int, int, int] | None:
        """Changed words, start and end of the closest wording around the naming phrase at ``at``; None if none is close."""
        end = at + len(self.phrases[0])
        left = self._reach(self.before, words[max(0, at - len(self.before) - self.most) : at][::-1])
        right = self._reach(self.after, words[end : end + len(self.after) + self.most])
        ways = [(max(m + n, a - len(self.before) + m + b - len(self.after) + n), m + n, at - a, end + b) for m, a in left for n, b in right]
        changed, _, start, end = min(ways, default=(self.most + 1, 0, 0, 0))
        if changed > self.most:
            return None
        found = f" {' '.join(words[start:end])} "
        return (changed, start, end) if all(f" {' '.join(p)} " in found for p in self.phrases[1:]) else None

    def _reach(self, part: list[str], near: list[str]) -> list[tuple[int, int]]:
        """For each allowed number of missing words of ``part``, how many of the words ``near`` hold the others."""
        common, reach = _common(part, near)[-1], []
        for missing in range(min(self.most, len(part)) + 1):
            if len(part) - missing <= common[-1]:
                reach.append((missing, common.index(len(part) - missing)))
        return reach


class Licence:
    """The notices of one licence, and a compressor that knows their wording."""

    def __init__(self, name: str, templates: list[Template]):
        self.name = name
        self.named = defaultdict(lambda: defaultdict(list))
        for template in templates:
            self.named[template.phrases[0][0]][template.phrases[0]].append(template)
        # Names come in many frames; each name and each frame is needed once.
        wording = dict.fromkeys(" ".join(part) for t in templates for part in (t.words[: t.at], t.words[t.at :]))
        known = zstandard.ZstdCompressionDict("\n".join(wording).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        self.primed = zstandard.ZstdCompressor(dict_data=known, write_content_size=False)

    def confirm(self, words: list[str], first: int, last: int) -> Iterator[tuple[int, int, int, Template]]:
        """Changed less explained words, start, end and template of each wording named in words ``first`` to ``last``."""
        for at in range(first, last):
            for phrase, templates in self.named.get(words[at], {}).items():
                if tuple(words[at : at + len(phrase)]) == phrase:
                    for template in templates:
                        if fit := template.fit(words, at):
                            changed, start, end = fit
                            yield 2 * changed - len(template.words), start, end, template


class LicenseMatcher:
    """Finds the wording of templates in texts."""

    def __init__(self, templates: Iterable[tuple[str, str]], cues: str, most_changed: float):
        self.plain, self.cues = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False), re.compile(cues)
        by_name = defaultdict(list)
        for name, text in templates:
            by_name[name].append(Template(name, text, most_changed))
        self.licences = [Licence(*item) for item in by_name.items()]

    def blocks(self, text: str, starts: list[int]) -> Iterator[tuple[int, int]]:
        """First and last word of the stretches around hints; words start at ``starts``. Every hint is in one."""
        first = last = None
        for cue in self.cues.finditer(text):
            at = max(0, bisect_right(starts, cue.start()) - 1)
            if first is not None and (at > last + AFTER or at > first + LONGEST):
                yield max(0, first - BEFORE), min(len(starts), last + AFTER)
                first = None
            first, last = at if first is None else first, at
        if first is not None:
            yield max(0, first - BEFORE), min(len(starts), last + AFTER)

    def rank(self, block: str) -> list[tuple[int, float, Licence]]:
        """Bytes saved and their share of the compressed size for every licence, most first."""
        data = block.encode("utf-8", "replace")
        plain = len(self.plain.compress(data))
        saved = [(plain - len(licence.primed.compress(data)), licence) for licence in self.licences]
        return sorted(((n, n / plain, licence) for n, licence in saved), key=lambda s: -s[0])

    def find(self, text: str) -> Iterator[tuple]:
        """Licence, start, end, saved share of the compressed size, and words missing and added of each statement.

        Of overlapping wordings the one of the licence that saves most bytes counts, then the one that
        explains most words.
        """
        places = list(_WORD.finditer(text))
        words = [_key(m[1]) for m in places]
        taken: set[int] = set()
        for first_word, last_word in self.blocks(text, [m.start() for m in places]):
            fits = [
                (-saved, explained, start, end, share, template)
                for saved, share, licence in self.rank(" ".join(words[first_word:last_word]))
                for explained, start, end, template in licence.confirm(words, first_word, last_word)
            ]
            for *_, start, end, share, template in sorted(fits, key=lambda f: f[:4]):
                first, last = places[start].start(), places[end - 1].end()
                if not taken.isdisjoint(range(start, end)) or (template.label and ":" not in text[first:last]):
                    continue
                taken.update(range(start, end))
                missing, added = _differences(template.words, words[start:end])
                added = [places[start + i][1] for i in added]
                if not _NEGATED.search(text[max(0, first - 60) : first]) and not any(_NEGATED.search(f"{word} ") for word in added):
                    yield template.name, first, last, share, [template.shown[i] for i in missing], added


@lru_cache(maxsize=1)
def _matcher(templates: tuple[tuple[str, str], ...], cues: str, most_changed: float) -> LicenseMatcher:
    """A worker prepares the templates once for all of its tasks."""
    return LicenseMatcher(templates, cues, most_changed)


def license_statements(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, cues: str = CUES, most_changed: float = 0.2) -> DataFrame:
    """Every passage that words a licence like one of the ``templates``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``cues`` matches whatever hints at
    a licence; blocks are cut around it and every licence is tried on them, those whose wording saves most
    bytes first. A licence counts where the text words one of its templates: the words that a template has in
    braces must all be there, side by side. Of all its words at most the share ``most_changed`` may be
    missing, added or replaced. Case, punctuation, line breaks and what stands before or after the
    passage do not matter, except that a statement after "not", "never", "no" or "n't", with one word
    between them at most, is none. Short labels such as "License: MIT" need their colon. Returns ``doc_id``, ``license``, ``start`` and ``end`` (characters),
    ``saved`` (share of the block's compressed size that the licence's wording saves), ``missing`` and ``added`` words.
    Documents without such a passage, null and empty texts have no rows; repeated rows are reported
    repeatedly.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = _matcher(tuple(templates), cues, most_changed)
        for batch in batches:
            found = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"], batch["text"]) for match in matcher.find(text)]
            out = pd.DataFrame(found, columns=["doc_id", "license", "start", "end", "saved", "missing", "added"])
            yield out.astype({"doc_id": "Int64"})

    rows = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(cues))
    return rows.mapInPandas(
        scan, "doc_id long, license string, start long, end long, saved double, missing array<string>, added array<string>"
    )
