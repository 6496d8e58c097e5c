"""Find license notices in texts: fixed phrases, and passages that hold most words of a known notice.

Notices and passages are compared as sets of words, and every passage that holds enough of a notice
is found. Words are ordered from rare to frequent over the whole corpus. A passage that holds enough of
a notice has one of the notice's few rarest words (its prefix), so texts without any are done at once.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of common public license notices, by SPDX-like name.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ],
    "cc-by-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0"],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "mit-notice": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
MOST_NOTICE_WORDS = 100_000  # all notices together go to every task

_APART = bytes(i for i in range(128) if not chr(i).isalnum())
_WORDS = bytes.maketrans(string.ascii_uppercase.encode() + _APART, string.ascii_lowercase.encode() + b" " * len(_APART))
_SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def words_of(text: str) -> list[bytes]:
    """Runs of digits, letters and all characters beyond ASCII; A to Z count as lower case."""
    return text.encode().translate(_WORDS).split()


def phrase_places(words: list[bytes], phrase: bytes) -> list[int]:
    """The places, from 0, where the phrase's words stand one after another."""
    joined, wanted = b" " + b" ".join(words) + b" ", b" " + phrase + b" "
    found, at, place, counted = [], joined.find(wanted), 0, 0
    while at >= 0:
        place += joined.count(b" ", counted, at)
        counted = at
        found.append(place)
        at = joined.find(wanted, at + 1)
    return found


class Notice:
    """A notice's words from rare to frequent, and how many of them a passage needs."""

    def __init__(self, label: str, text: str, frequency: Mapping[bytes, int], share: float):
        words = words_of(text)
        self.label, self.length = label, len(words)
        self.words = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(self.words)}
        self.least = max(1, -int(-len(self.words) * share // 1))
        self.prefix = frozenset(self.words[: len(self.words) - self.least + 1])

    def best_share(self, places: list[tuple[int, int]], prefix_places: list[int]) -> float:
        """The largest share of the notice that one passage holds, or 0 if none holds enough.

        ``places`` are the text's (place, rank) of the notice's words, ``prefix_places`` those of
        its prefix. A passage is twice as long as the notice and starts at a multiple of its length,
        so whatever is no longer than the notice lies whole in one.
        """
        best, starts = 0, {s for p in prefix_places for s in (p // self.length, p // self.length - 1) if s >= 0}
        passages = defaultdict(set)
        for place, rank in places:
            for start in (place // self.length, place // self.length - 1):
                if start in starts:
                    passages[start].add(rank)
        for ranks in passages.values():
            # By length: too few words. By position: too few words of the notice follow the passage's rarest one.
            if len(ranks) >= self.least and len(self.words) - min(ranks) >= self.least:
                best = max(best, len(ranks))
        return best / len(self.words)


def document_frequencies(df: DataFrame, words: frozenset[bytes], text: str = "text") -> dict[bytes, int]:
    """In how many texts of ``df`` each of the words occurs. The driver gets one number a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = dict.fromkeys(words, 0)
        for batch in batches:
            for value in batch.column(0):
                for word in words.intersection(words_of(value.as_py() or "")):
                    found[word] += 1
        held = {w: n for w, n in found.items() if n}
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "texts"])

    counts = df.select(text).mapInArrow(count, "word binary, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    return {bytes(r["word"]): r["texts"] for r in counts.collect()}


def scan_licenses(
    df: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, list[str]] = NOTICES,
    share: float = 0.9,
    text: str = "text",
) -> DataFrame:
    """Add what license phrases and notices each text of ``df`` holds.

    * ``n_words``: words of the text; a null text has none
    * ``n_base``, ``first_word``, ``last_word``: places of all phrases, and the first and last of them (from 0, or null)
    * ``base_labels``: labels of the phrases found, sorted and joined by commas
    * ``labels``: these and the labels of all notices of which one passage holds at least ``share`` of the different words
    * ``score``: the largest share found, 1 for a whole phrase, 0 for nothing

    Notices go to every task, so together they may have MOST_NOTICE_WORDS words. Texts never move.
    """
    texts = [(label, notice) for label, several in notices.items() for notice in several]
    vocabulary = [w for _, notice in texts for w in words_of(notice)]
    if len(vocabulary) > MOST_NOTICE_WORDS:
        raise ValueError(f"notices have more than {MOST_NOTICE_WORDS} words")
    frequency = document_frequencies(df, frozenset(vocabulary), text)
    known = [Notice(label, notice, frequency, share) for label, notice in texts if words_of(notice)]
    rare = frozenset(w for notice in known for w in notice.prefix)
    wanted = {b" ".join(words_of(phrase)): label for phrase, label in phrases.items()}

    def scan(value: str) -> dict:
        words = words_of(value)
        places = {phrase: phrase_places(words, phrase) for phrase in wanted}
        base = {wanted[phrase] for phrase, found in places.items() if found}
        every = [p for found in places.values() for p in found]
        labels, best = set(base), float(bool(base))
        present = rare.intersection(words)
        candidates = [notice for notice in known if not notice.prefix.isdisjoint(present)]
        if candidates:
            of_word = defaultdict(list)
            listed = frozenset(w for notice in candidates for w in notice.words)
            for place, word in enumerate(words):
                if word in listed:
                    of_word[word].append(place)
            for notice in candidates:
                held = [(p, rank) for w, rank in notice.rank.items() for p in of_word.get(w, ())]
                part = notice.best_share(held, [p for w in notice.prefix for p in of_word.get(w, ())])
                if part:
                    labels.add(notice.label)
                    best = max(best, part)
        return {
            "n_words": len(words),
            "n_base": len(every),
            "first_word": min(every, default=None),
            "last_word": max(every, default=None),
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)),
            "score": best,
        }

    numbers = [(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")]
    result = pa.struct([*numbers, ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    def scan_all(values: pa.Array) -> pa.Array:
        return pa.array([scan(value.as_py() or "") for value in values], result)

    added = re.findall(r"(\w+) \w+", _SCHEMA)
    found = F.arrow_udf(scan_all, _SCHEMA)(F.col(text))
    return df.select(*[c for c in df.columns if c not in added], F.inline(F.array(found)))
