"""Find license notices by how much a known wording helps to compress them.

Every template is cut into so many short runs of words that a notice close
enough to it must hold one of them unchanged. Around each such run, the block of
text that the template could cover is compressed alone and with the template as
a raw dictionary. Blocks are ranked by the bytes saved, and the best one counts
if its exact wording confirms it: the differences are listed, and a difference
in a number, in a license's name or in too many words rejects it. So a notice
that holds another license's wording and more is named for the whole of it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _gnu(work: str, license_name: str, version: str) -> str:
    """The notice that the GNU licenses ask authors to put in each file."""
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{license_name} as published by the Free Software Foundation, either version {version} of the License, "
            "or (at your option) any later version.")


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:")
_BSD_TWO = (f"{_BSD} Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
            "list of conditions and the following disclaimer in the documentation and/or other materials provided with "
            "the distribution.")
_FREE_USE = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted")

#: Common notices of licenses, by SPDX identifier. "BSD" is the family, where the conditions are not given.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "BSD": [_BSD],
    "BSD-2-Clause": [_BSD_TWO],
    "BSD-3-Clause": [
        f"{_BSD_TWO} Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission."],
    "ISC": [f"{_FREE_USE}, provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": [f"{_FREE_USE}."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0-or-later": [_gnu("program", "General Public License", "2")],
    "GPL-3.0-or-later": [_gnu("program", "General Public License", "3")],
    "LGPL-2.1-or-later": [_gnu("library", "Lesser General Public License", "2.1")],
    "LGPL-3.0-or-later": [_gnu("library", "Lesser General Public License", "3")],
    "AGPL-3.0-or-later": [_gnu("program", "Affero General Public License", "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "all-rights-reserved": ["All rights reserved."],
}
LEAST_SAVED = 0.25  # share of a notice's compressed size
LEAST_AGREEMENT = 0.8  # share of words, of the notice and of the template

# A number that starts an item of a list is no word of the notice.
_WORD = re.compile(r"^\W*\d[.)]\s+(?=[A-Z])|([\w.+-]*\w)", re.MULTILINE)
_DECISIVE = re.compile(r"\d|\b(?:apache|mit|gnu|lesser|affero|mozilla|cc|by|attribution|commons)\b")


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text) if word]


def _packer(wording: str | None) -> zstandard.ZstdCompressor:
    if wording is None:
        return zstandard.ZstdCompressor(level=19)
    held = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=held)


class _Template:
    """A license's wording, and how to look for it."""

    def __init__(self, name: str, wording: str) -> None:
        self.name, self.words = name, _words(wording)
        self.slack = len(self.words) // 4  # changes that leave four fifths of the words in common
        self._alone, self._primed = _packer(None), _packer(wording)
        self.confirm = lru_cache(maxsize=2_000)(self._confirm)
        self.saved = lru_cache(maxsize=2_000)(self._saved)

    def runs(self) -> Iterator[tuple[int, list[str]]]:
        """One run of words more than a notice may have changes, so that at least one is in it unchanged."""
        count = self.slack + 1
        cuts = [len(self.words) * i // count for i in range(count + 1)]
        for begin, end in zip(cuts, cuts[1:]):
            yield begin, self.words[begin:end]

    def may_match(self, words: list[str]) -> bool:
        """Whether a block has enough of the template's words, in any order."""
        return len(set(self.words) - set(words)) <= (1 - LEAST_AGREEMENT) * len(self.words)

    def _saved(self, block: str) -> tuple[int, int]:
        """The bytes that the template saves in compressing ``block``, and the compressed size without it."""
        raw = block.encode("utf-8", "replace")
        alone = len(self._alone.compress(raw))
        return alone - len(self._primed.compress(raw)), alone

    def _confirm(self, block: tuple[str, ...]) -> tuple[int, int, list[str]] | None:
        """The words of ``block`` that make up the notice (begin, end), and every difference as ``template -> block``."""
        same = [m for m in SequenceMatcher(None, self.words, block, autojunk=False).get_matching_blocks() if m.size]
        if not same:
            return None
        begin, end = same[0].b, same[-1].b + same[-1].size
        if sum(m.size for m in same) < LEAST_AGREEMENT * max(len(self.words), end - begin):
            return None
        notice = block[begin:end]
        changes = [f"{' '.join(self.words[i:j])} -> {' '.join(notice[k:m])}" for kind, i, j, k, m in
                   SequenceMatcher(None, self.words, notice, autojunk=False).get_opcodes() if kind != "equal"]
        return None if any(_DECISIVE.search(change) for change in changes) else (begin, end, changes)


class LicenseScanner:
    """Names the license of notices; remembers blocks seen lately."""

    def __init__(self, templates: dict[str, list[str]]) -> None:
        self._templates = [_Template(name, wording) for name, wordings in templates.items() for wording in wordings]
        # Each run of words is looked up by its longest word.
        self._anchors = defaultdict(list)
        for template in self._templates:
            for offset, run in template.runs():
                if run:
                    anchor = max(range(len(run)), key=lambda i: len(run[i]))
                    self._anchors[run[anchor]].append((anchor, run, offset, template))

    def _blocks(self, words: list[str]) -> Iterator[tuple[int, int, _Template]]:
        """(begin, end, template): the words that a template could cover, with room for changes."""
        anchors, seen = self._anchors, set()
        for place in [i for i, word in enumerate(words) if word in anchors]:
            for anchor, run, offset, template in anchors[words[place]]:
                first = place - anchor
                start = first - offset
                if first < 0 or words[first:first + len(run)] != run or (start, template) in seen:
                    continue
                seen.add((start, template))
                begin, end = max(0, start - template.slack), min(len(words), start + len(template.words) + template.slack)
                if template.may_match(words[begin:end]):
                    yield begin, end, template

    def notices(self, text: str) -> list[tuple[int, str, float, list[str]]]:
        """(begin, license, saved, differences) of every notice in ``text``, in order."""
        words = _words(text)
        blocks = list(self._blocks(words))
        if not blocks:
            return []
        places = [m.span(1) for m in _WORD.finditer(text) if m[1]]

        def part(begin: int, end: int) -> str:
            return text[places[begin][0]:places[end - 1][1]]

        ranked = sorted(blocks, key=lambda b: (-b[2].saved(part(b[0], b[1]))[0], b[0], b[2].name))
        found, taken = [], set()
        for begin, end, template in ranked:
            confirmed = template.confirm(tuple(words[begin:end]))
            if confirmed is None:
                continue
            first, last = begin + confirmed[0], begin + confirmed[1]
            saved, alone = template.saved(part(first, last))
            if saved >= LEAST_SAVED * alone and taken.isdisjoint(range(first, last)):
                taken.update(range(first, last))
                found.append((places[first][0], template.name, saved / alone, confirmed[2]))
        return sorted(found)


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  templates: dict[str, list[str]] | None = None) -> DataFrame:
    """(id, line, start, license, saved, differences) for every license notice.

    ``line`` is the line in which the notice begins, from 0, and ``start`` that
    line's first character, counted from the text's beginning; ``saved`` is the share of compressed bytes that the template saves. Texts
    are whole; lines of any length are read. NULL and empty texts have no
    notices. Repeated rows give repeated results. Other columns are ignored. An
    empty table gives an empty result.
    """
    wordings = TEMPLATES if templates is None else templates

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(wordings)
        for batch in batches:
            found = []
            for doc, text in zip(batch["id"], batch["text"]):
                for begin, *notice in scanner.notices(text):
                    found.append((doc, text.count("\n", 0, begin), text.rfind("\n", 0, begin) + 1, *notice))
            yield pd.DataFrame(found, columns=["id", "line", "start", "license", "saved", "differences"]).astype({"id": "Int64"})

    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .where("text <> ''")
            .mapInPandas(run, "id long, line int, start long, license string, saved double, differences array<string>")
            .withColumnRenamed("id", id_column))
