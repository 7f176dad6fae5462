"""Licence notices found with a generalised suffix automaton of their words.

The automaton holds every run of words of all notice templates. Streaming a text
through it gives, at each word, the longest run ending there that some template
contains. Matches that cannot be made longer are chained, in order and with small
gaps, into spans that cover a template; a span that covers enough of it carries
the template's label, unless an overlapping span covers more of another one. The
words that tell variants and versions of a licence apart are never skipped: a span
has exactly those of its template.

Fixed phrases are read off the same states: a phrase ends at a word if it is a
suffix of the run matched there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sluice.llm.texts import whole_text
from sluice.sources.tables import read_table

#: Phrases that count wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wording of common notices, with the label a text gets for it.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "gpl-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
]

_CC_VARIANTS = ["", "-ShareAlike", "-NonCommercial", "-NoDerivatives", "-NonCommercial-ShareAlike", "-NonCommercial-NoDerivatives"]
_CC_CODES = ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
_GNU_VERSIONS = [
    ("gpl-3.0", "", "3"),
    ("gpl-2.0", "", "2"),
    ("gpl-1.0", "", "1"),
    ("lgpl-3.0", "Lesser ", "3"),
    ("lgpl-2.1", "Lesser ", "2.1"),
    ("lgpl-2.0", "Library ", "2"),
    ("agpl-3.0", "Affero ", "3"),
]
_NAMED = [
    ("mpl", "Mozilla Public License", ["2.0"]),
    ("epl", "Eclipse Public License", ["1.0", "2.0"]),
    ("ecl", "Educational Community License", ["1.0", "2.0"]),
    ("afl", "Academic Free License", ["2.1", "3.0"]),
]


def _variants():
    """Notices of the licences that come in several variants and versions."""
    for version, region in _CC_VERSIONS.items():
        for code, variant in zip(_CC_CODES, _CC_VARIANTS):
            label = f"cc-{code.lower()}-{version}"
            yield label, f"This work is licensed under a Creative Commons Attribution{variant} {version} {region} License."
            yield label, f"Licensed under CC {code} {version}."
    for label, variant, version in _GNU_VERSIONS:
        name = f"GNU {variant}General Public License"
        yield label, f"This work is licensed under the {name}, version {version}."
        yield label, f"This work is licensed under the {name} v{version}."
        yield label, (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
            f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
        )
    for code, name, versions in _NAMED:
        for version in versions:
            yield f"{code}-{version}", f"Licensed under the {name}, Version {version}."
            yield f"{code}-{version}", f"This Source Code Form is subject to the terms of the {name}, v. {version}."
    for version in ("1.1", "1.2", "1.3"):
        yield f"gfdl-{version}", (
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            f"Documentation License, Version {version} or any later version published by the Free Software Foundation"
        )
    for version in ("1.0", "1.1"):
        yield f"apache-{version}", f"Licensed under the Apache License, Version {version}."
        yield f"mpl-{version}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}."


TEMPLATES += [x for x in _variants() if x not in TEMPLATES]

#: Words that tell licences and their variants apart, and those that tell versions apart.
_NAME = rb"(?:apache|mit|mozilla|eclipse|educational community|academic free|documentation)(?![^ ])"
_VARIANT = _NAME + rb"|non ?commercial|no ?deriv|share ?alike|(?<=by |nc )(?:nc|nd|sa)(?![^ ])|lesser|affero|library(?= general)"
_VERSION = rb"v?[1-9][0-9]?(?![^ ])"

LONG_MATCH, MAX_GAP, MIN_COVERED = 3, 6, 0.8

#: ASCII letters in lower case, digits and all bytes outside ASCII make words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass
class Span:
    """Words ``first`` to ``last`` of a text, and the share of a template they cover."""

    label: str
    first: int
    last: int
    covered: float


class NoticeAutomaton:
    """A suffix automaton over the words of several token sequences."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.vocabulary: dict[bytes, int] = {}
        sources = [(label, words_of(text.encode())) for label, text in templates]
        wanted = [(label, words_of(text.encode())) for text, label in phrases.items()]
        sequences = [
            [self.vocabulary.setdefault(word, len(self.vocabulary)) for word in words] for _, words in sources + wanted
        ]
        for sequence in sequences:
            last = 0
            for token in sequence:
                last = self._extend(last, token)
        self.pairs = np.zeros((len(self.vocabulary), len(self.vocabulary)), bool)
        for sequence in sequences:
            self.pairs[sequence[:-1], sequence[1:]] = True
        self.templates = [(label, len(words)) for label, words in sources]
        self.wording = [words for _, words in sources]
        #: by template: what finds its distinguishing words; versions only count if it names one
        self.marks = [re.compile(rb"(?<![^ ])(?:%s)" % _VARIANT) for _ in sources]
        for template, words in enumerate(self.wording):
            if re.search(rb"(?<![^ ])" + _VERSION, b" ".join(words)):
                self.marks[template] = re.compile(rb"(?<![^ ])(?:%s|%s)" % (_VARIANT, _VERSION))
        #: by state: (template, position) of each place where its runs end
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.next]
        #: by state: (label, length) of the phrases that its runs end with
        self.phrases: list[list[tuple[str, int]]] = [[] for _ in self.next]
        for template, sequence in enumerate(sequences[: len(sources)]):
            state = 0
            for position, token in enumerate(sequence):
                state = up = self.next[state][token]
                while up > 0:
                    self.places[up].append((template, position))
                    up = self.link[up]
        for (label, _), sequence in zip(wanted, sequences[len(sources) :]):
            state = 0
            for token in sequence:
                state = self.next[state][token]
            self.phrases[state].append((label, len(sequence)))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.phrases[state] = self.phrases[state] + self.phrases[self.link[state]]

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, token: int) -> int:
        """The state of exactly the runs of ``state`` plus ``token``, split off
        from longer runs if it shares their state."""
        target = self.next[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        short = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = short
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = short
            state = self.link[state]
        return short

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, token)
        return new

    def statistics(self, tokens: np.ndarray):
        """``(position, state, length)`` at every word where a run of two or more
        words of some template ends; -1 stands for unknown words."""
        known = (tokens[:-1] >= 0) & (tokens[1:] >= 0)
        joined = np.flatnonzero(known)
        joined = joined[self.pairs[tokens[joined], tokens[joined + 1]]].tolist()
        before = -2
        state = length = 0
        for i in joined:
            if i != before + 1:
                state, length = self.next[0][int(tokens[i])], 1
            token = int(tokens[i + 1])
            while token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state, length, before = self.next[state][token], length + 1, i
            yield i + 1, state, length

    def scan(self, text: bytes) -> tuple[int, list[Span], list[Span]]:
        """The number of words, the places of the phrases, and the notices."""
        words = words_of(text)
        tokens = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        phrases, matches, open_ = [], [], None
        for at, state, length in self.statistics(tokens):
            phrases += [Span(x, at - size + 1, at, 1.0) for x, size in self.phrases[state] if size <= length]
            if open_ and not (at == open_[0] + 1 and length == open_[2] + 1):
                matches.append(open_)
            open_ = (at, state, length)
        matches += [open_] if open_ else []
        return len(words), phrases, self.chain([m for m in matches if m[2] >= LONG_MATCH], words)

    def same_marks(self, template: int, ours: list[bytes], theirs: list[bytes]) -> bool:
        """Whether two runs of words have the same distinguishing words."""
        if ours == theirs:
            return True
        ours, theirs = (self.marks[template].findall(b" ".join(words)) for words in (ours, theirs))
        return [x.replace(b" ", b"").lstrip(b"v") for x in ours] == [x.replace(b" ", b"").lstrip(b"v") for x in theirs]

    def chain(self, matches: list[tuple[int, int, int]], words: list[bytes]) -> list[Span]:
        """Spans of the templates that are covered well enough by matches in ``words``."""
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        for at, state, length in matches:
            for template, position in self.places[state]:
                best = (at - length + 1, at, position, length)
                for first, last, reached, covered in reversed(chains.get(template, [])):
                    if last < at - length - MAX_GAP - self.templates[template][1]:
                        break
                    fresh = min(length, at - last, position - reached)
                    if fresh <= 0 or at - length - last > MAX_GAP or covered + fresh <= best[3]:
                        continue
                    skipped = self.wording[template][reached + 1 : position - fresh + 1]
                    if self.same_marks(template, words[last + 1 : at - fresh + 1], skipped):
                        best = (first, at, position, covered + fresh)
                chains.setdefault(template, []).append(best)
        spans = [
            Span(self.templates[template][0], first, last, min(1.0, covered / self.templates[template][1]))
            for template, found in chains.items()
            for first, last, _, covered in found
            if covered >= MIN_COVERED * self.templates[template][1]
            and self.same_marks(template, words[first : last + 1], self.wording[template])
        ]
        kept: list[Span] = []
        for span in sorted(spans, key=lambda s: (s.first, -s.covered, s.last)):
            if kept and span.first <= kept[-1].last:
                if (span.covered, span.last - span.first) > (kept[-1].covered, kept[-1].last - kept[-1].first):
                    kept[-1] = span
            else:
                kept.append(span)
        return kept


_SPANS = "array<struct<label: string, first: long, last: long, covered: double>>"
FOUND = f"struct<n_words: long, phrases: {_SPANS}, notices: {_SPANS}>"
_ARROW_SPANS = pa.list_(
    pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("covered", pa.float64())])
)
_ARROW_FOUND = pa.struct([("n_words", pa.int64()), ("phrases", _ARROW_SPANS), ("notices", _ARROW_SPANS)])


def notice_scanner(spark: SparkSession, automaton: NoticeAutomaton | None = None):
    """A column function from a text to ``n_words``, the ``phrases`` and the
    ``notices`` in it, as spans of word positions from 0. Null counts as empty."""
    shared = spark.sparkContext.broadcast(automaton or NoticeAutomaton())

    @arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            n_words, phrases, notices = shared.value.scan(text.as_buffer().to_pybytes())
            rows.append({"n_words": n_words, "phrases": [vars(s) for s in phrases], "notices": [vars(s) for s in notices]})
        return pa.array(rows, _ARROW_FOUND)

    return lambda text: scan(whole_text(text))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document. The score is the largest
    share of a template that the text covers, 1 for a whole phrase."""
    scan = notice_scanner(spark)
    found: DataFrame = read_table(spark, root, "documents").select("doc_id", scan(F.col("text")).alias("found"))
    phrases, notices = F.col("found.phrases"), F.col("found.notices")
    return found.select(
        "doc_id",
        "found.n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first"]).alias("first_word"),
        F.array_max(phrases["first"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(phrases["label"])), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(phrases["label"], notices["label"])), ",").alias("labels"),
        F.coalesce(F.array_max(F.concat(phrases["covered"], notices["covered"])), F.lit(0.0)).alias("score"),
        notices.alias("notices"),
    )
