"""Find licence notices by comparing stretches of words with known notices."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.types import _parse_datatype_string

from grackle.llm.text import map_rows

BSD_HEAD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:"
)
BSD_CLAUSES = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_THIRD_CLAUSE = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
)

#: Public notice texts by SPDX identifier; a notice may span several lines.
NOTICES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ],
    # The first words of both BSD licences: alone, they do not tell which one it is.
    "BSD-2-Clause OR BSD-3-Clause": [BSD_HEAD],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", BSD_HEAD + BSD_CLAUSES],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", BSD_HEAD + BSD_CLAUSES + BSD_THIRD_CLAUSE],
    "ISC": [
        "Released under the ISC License.",
        ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": [ISC_GRANT + "."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ],
    "CC0-1.0": [
        "This work is licensed under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
        "to this software to the public domain worldwide.",
    ],
}

for _id, _name, _version in (
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
):
    NOTICES[_id] = [
        f"This work is licensed under the GNU {_name} Public License, version {_version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} "
        f"Public License as published by the Free Software Foundation, either version {_version} of the License, or (at "
        "your option) any later version.",
    ]

for _id, _name in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _kind in (("3.0", "Unported"), ("4.0", "International")):
        NOTICES[f"CC-{_id}-{_version}"] = [
            f"Licensed under CC {_id} {_version}.",
            f"This work is licensed under a Creative Commons {_name} {_version} {_kind} License.",
        ]

#: Words near the beginning of full licence texts that tell them apart.
for _id, _text in {
    "GPL-3.0": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "AGPL-3.0": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
    "specifically designed to ensure cooperation with the community in the case of network server software.",
    "LGPL-3.0": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 "
    "of the GNU General Public License, supplemented by the additional permissions listed below.",
    "CC0-1.0": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related "
    "Rights (defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of "
    "authorship and/or a database (each, a \"Work\").",
}.items():
    NOTICES[_id].append(_text)

LEAST_DICE = 0.8
TERM = re.compile(r"[^\W_]+")


def bigrams(words: list[str]) -> Counter:
    """Word pairs with their counts; a single word is paired with nothing."""
    return Counter(zip(words, words[1:]) if len(words) != 1 else [(words[0], "")])


class Notices:
    """Known notices, and which of them hold a word pair."""

    def __init__(self, notices: Mapping[str, list[str]], least: float):
        self.least = least
        self.known = [(name, bigrams(TERM.findall(t.lower()))) for name, texts in notices.items() for t in texts]
        self.holders: dict[tuple[str, str], list[int]] = {}
        for n, (_, pairs) in enumerate(self.known):
            for pair in pairs:
                self.holders.setdefault(pair, []).append(n)
        self.single = any(not second for _, second in self.holders)

    def stretches(self, pairs: list[tuple[str, str]], places: list[int], known: Counter) -> Iterator[tuple[float, int, int, int]]:
        """Similarity, size of both, first and last pair of the best stretch from each place on.

        ``places`` are those of the pairs that the notice holds; a stretch begins and ends with one.
        """
        total = known.total()
        fewest = max(ceil(total * self.least / (2 - self.least) - 1e-9), 1)
        longest = total * (2 - self.least) / self.least + 1e-9
        for n in range(len(places) - fewest + 1):
            first = places[n]
            if places[n + fewest - 1] - first >= longest:
                continue
            seen: Counter = Counter()
            shared, best = 0, (0.0, 0, 0, 0)
            for last in islice(places, n, None):
                size = last - first + 1
                if size > longest:
                    break
                pair = pairs[last]
                seen[pair] += 1
                shared += seen[pair] <= known[pair]
                best = max(best, (2 * shared / (size + total), size + total, first, last))
            if best[0] >= self.least:
                yield best

    def find(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """Licence, similarity, first and last line of each notice in ``text``.

        A notice may begin and end within a line.  Of overlapping stretches
        the one counts that is furthest above the least similarity, in pairs,
        so that a whole notice goes before a short one inside it.
        """
        words, lines = [], []
        for n, line in enumerate(text.lower().split("\n")):
            found = TERM.findall(line)
            words += found
            lines += [n] * len(found)
        candidates = []
        for pairs, width in ((list(zip(words, words[1:])), 2), ([(w, "") for w in words] if self.single else [], 1)):
            places: dict[int, list[int]] = {}
            for at, pair in enumerate(pairs):
                for n in self.holders.get(pair, ()):
                    places.setdefault(n, []).append(at)
            for n, at in places.items():
                name, known = self.known[n]
                for dice, size, first, last in self.stretches(pairs, at, known):
                    candidates.append(((self.least - dice) * size, -dice, first, last + width, name))
        taken: set[int] = set()
        for _, dice, first, end, name in sorted(candidates):
            if taken.isdisjoint(range(first, end)):
                taken.update(range(first, end))
                yield name, -dice, lines[first], lines[end - 1]


def scan_licenses(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, least: float = LEAST_DICE) -> DataFrame:
    """doc_id, license, dice, first_line and last_line of every notice found; lines count from 0.

    A document without a notice, or with a null text, gives no row; repeated
    rows give their notices again.
    """
    notices = dict(notices)
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = _parse_datatype_string(f"doc_id {key}, license string, dice double, first_line int, last_line int")

    def scan(ids: list, texts: list[str | None]) -> Iterator[tuple]:
        known = Notices(notices, least)
        for doc_id, text in zip(ids, texts):
            for found in known.find(text) if text else ():
                yield doc_id, *found

    return map_rows(docs, ["doc_id", "text"], schema, scan)
