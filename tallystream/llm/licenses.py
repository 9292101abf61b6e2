"""Finding license notices by how well a known notice helps to compress a text."""

from __future__ import annotations

import difflib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.tables import read_table

# Standard notices by SPDX identifier. A license may have several wordings.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
]

CUES = r"(?iu)licen[sc]e|permission|redistribut|free software|creative commons"
LEAST_SAVING = 0.3
LEAST_KEPT = 0.8


def _words(text: str) -> list[str]:
    return re.findall(r"[\w.+/-]*\w", text.lower())


def own_cues(notice: str) -> list[str]:
    """The words that give a notice away which has none of the usual ones: its longest, one more than may be missing."""
    if re.search(CUES, notice):
        return []
    words = sorted(_words(notice), key=len, reverse=True)
    return words[: len(words) - math.ceil(LEAST_KEPT * len(words)) + 1]


def cue_pattern(notices: list[tuple[str, str]]) -> str:
    """A pattern that every text with one of the notices matches."""
    return "|".join([CUES, *sorted({re.escape(word) for _, notice in notices for word in own_cues(notice)})])


class NoticeScanner:
    """Compares blocks with the notices: compression ranks them, and the wording confirms the best."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.notices = []
        self.cues = re.compile(cue_pattern(notices))
        self.reach = 0
        for name, notice in notices:
            known = zstandard.ZstdCompressionDict(notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            wanted, split = _words(notice), notice.split()
            self.notices.append((name, wanted, Counter(wanted), len(split), zstandard.ZstdCompressor(level=3, dict_data=known)))
            # How far before a cue word the notice may begin, with as many words added as may differ.
            cue = next((i for i in range(len(split)) if re.search(CUES, " ".join(split[i : i + 2]))), len(split))
            self.reach = max(self.reach, cue + int((1 - LEAST_KEPT) * len(split)) + 1)

    def _at(self, split: list[str], start: int) -> dict | None:
        """The best confirmed notice that begins at word ``start``, or None.

        Each notice sees as many words as it has itself. Notices are tried in the order of the share
        of compressed size they save; one is confirmed when most of its words are there in order.
        """
        ranked = []
        for i, (_, wanted, counts, size, compressor) in enumerate(self.notices):
            block = " ".join(split[start : start + size])
            found = _words(block)
            # Too few words in any order are too few in order.
            if (counts & Counter(found)).total() >= LEAST_KEPT * len(wanted):
                alone = len(self.plain.compress(block.encode()))
                ranked.append(((alone - len(compressor.compress(block.encode()))) / alone, -i, found))
        for saving, i, found in sorted(ranked, reverse=True):
            if saving < LEAST_SAVING:
                return None
            name, wanted, _, size, _ = self.notices[-i]
            steps = difflib.SequenceMatcher(None, wanted, found, autojunk=False).get_opcodes()
            kept = sum(b - a for kind, a, b, _, _ in steps if kind == "equal")
            if kept >= LEAST_KEPT * len(wanted):
                missing = [w for kind, a, b, _, _ in steps if kind != "equal" for w in wanted[a:b]]
                added = [w for kind, _, _, a, b in steps if kind != "equal" for w in found[a:b]]
                return {"license": name, "saving": saving, "missing": missing, "added": added, "start": start, "end": start + size, "kept": kept}
        return None

    def find(self, text: str) -> list[dict]:
        """All confirmed notices of a text, in order, each with the line it begins on.

        Every word from which a notice could reach a cue word is tried as its beginning. Of notices that
        overlap, the one with the most words in place counts, then the one with the fewest differences.
        """
        spans = [m.span() for m in re.finditer(r"\S+", text)]
        split, ends = [text[a:b] for a, b in spans], [b for _, b in spans]
        starts = set()
        for cue in self.cues.finditer(text):
            at = bisect_right(ends, cue.start())
            starts.update(range(max(0, at - self.reach), at + 1))
        hits = [hit for start in sorted(starts) if (hit := self._at(split, start))]
        hits.sort(key=lambda h: (-h["kept"], len(h["missing"]) + len(h["added"]), h["start"]))
        taken: list[dict] = []
        covered: set[int] = set()
        for hit in hits:
            own = range(hit["start"], min(hit["end"], len(split)))
            if covered.isdisjoint(own):
                covered.update(own)
                taken.append(hit | {"line": text.count("\n", 0, spans[hit["start"]][0])})
        return sorted(taken, key=lambda h: h["start"])


def license_notices(docs: DataFrame, *, key: str = "doc_id", text: str = "text", notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per notice found: key, line (from 0), license, saving, missing and added words.

    A notice may begin anywhere in a line, run on over the following lines, and share its line with others.
    ``missing`` and ``added`` list how the wording differs from the notice; both are empty for an exact
    one. NULL and empty texts have no rows; repeated rows repeat theirs. Only texts with a word
    that notices use leave the JVM.
    """
    notices = NOTICES if notices is None else notices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoticeScanner(notices)
        for batch in batches:
            hits = [(i, hit) for i, t in enumerate(batch.column(1)) for hit in scanner.find(t.as_py())]
            own = batch.column(0).take(pa.array([i for i, _ in hits], pa.int64()))
            words = pa.list_(pa.string())
            kinds = {"line": pa.int32(), "license": pa.string(), "saving": pa.float64(), "missing": words, "added": words}
            yield pa.RecordBatch.from_arrays([own, *(pa.array([h[n] for _, h in hits], kind) for n, kind in kinds.items())], ["key", *kinds])

    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").rlike(cue_pattern(notices)))
    schema = found.select("key").schema.add("line", "integer").add("license", "string").add("saving", "double")
    schema = schema.add("missing", T.ArrayType(T.StringType())).add("added", T.ArrayType(T.StringType()))
    return found.mapInArrow(run, schema).withColumnRenamed("key", key)


def licensed_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every license notice in the documents, with its line and how its wording differs."""
    return license_notices(read_table(spark, warehouse, "documents"))
