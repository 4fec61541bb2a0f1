"""License scans: licence phrases, and text blocks that hold most words of a licence notice.

Texts are cut into overlapping blocks of words, which are joined with the
notices as sets.  A block matches if it holds nine tenths of a notice's
distinct words or more, so reworded notices are found too.  All words of the
notices are ordered by how rare they are in the whole corpus.  A block can
match a notice only if

* it has one of the notice's first, rarest words (prefix filter),
* it has enough words of the notices at all (length filter), and
* enough words follow in both lists after the first common one (position filter).

What passes is counted out, so every match is found and no other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetweave.llm.words import NON_ALPHANUMERIC, word_groups
from assetweave.session import ship_package
from assetweave.sources.tables import read_table

CONTAINMENT = 0.9
# Blocks have two steps of words, so a notice of a step's length lies in one block whole.
STEP_WORDS = 32
# Phrases that name a licence, with its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Opening sentences of common licence notices, with the licence's label.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction": "mit",
    "Released under the MIT License": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "This work is licensed under the GNU General Public License": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation": "lgpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "The person who associated a work with this deed has dedicated the work to the public domain by waiving all of his "
    "or her rights to the work worldwide under copyright law": "cc0",
}


def _text_words(texts: list[str]) -> list[np.ndarray]:
    """Word fingerprints of each text, in order."""
    return [group.hashes[a:b] for group in word_groups(pa.array(texts, pa.string()), NON_ALPHANUMERIC) for a, b in zip(group.bounds, group.bounds[1:])]


def word_frequencies(documents: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of ``words`` (distinct fingerprints, ascending) occurs in all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for group in word_groups(batch.column(0), NON_ALPHANUMERIC):
                at = np.minimum(np.searchsorted(words, group.hashes), len(words) - 1)
                total += np.bincount(at[words[at] == group.hashes], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], names=["word", "n"])

    total = np.zeros(len(words), np.int64)
    for row in documents.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        total[row.word] = row.n
    return total


class Notices:
    """Word sets of the notices over one vocabulary, numbered from the rarest word on."""

    def __init__(self, texts: list[str], frequencies, containment: float) -> None:
        sets = [np.unique(words) for words in _text_words(texts)]
        self.vocabulary = np.unique(np.concatenate(sets)) if sets else np.empty(0, np.uint64)
        rare_first = np.lexsort([self.vocabulary, frequencies(self.vocabulary)]) if len(self.vocabulary) else np.empty(0, np.int64)
        self.rank = np.empty(len(rare_first), np.int64)
        self.rank[rare_first] = np.arange(len(rare_first))
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.least = np.array([math.ceil(round(containment * len(s), 9)) for s in sets], np.int64)
        # Place of each word in each notice's ordered list, or -1.
        self.places = np.full((len(sets), len(rare_first)), -1)
        for number, words in enumerate(sets):
            self.places[number, np.sort(self.rank[np.searchsorted(self.vocabulary, words)])] = np.arange(len(words))
        self.in_prefix = (self.places >= 0) & (self.places <= (self.sizes - self.least)[:, None])

    def matches(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Texts, first words, notices and containments of all matching blocks, in that order.

        Text ``k`` has the words ``hashes[bounds[k]:bounds[k + 1]]``.
        """
        none = np.empty(0, np.int64)
        if not len(self.vocabulary) or not len(hashes):
            return none, none, none, none
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == hashes)
        word = self.rank[at[known]]
        text = np.searchsorted(bounds, known, "right") - 1
        # Steps are numbered through all texts, with one left out before each text; a block is a step and the next one.
        steps = -(-np.diff(bounds) // STEP_WORDS) + 1
        first_step = np.cumsum(steps) - steps + 1
        step = first_step[text] + (known - bounds[text]) // STEP_WORDS
        promising = np.zeros(steps.sum() + 2, bool)
        leading = step[self.in_prefix.any(axis=0)[word]]
        promising[leading] = promising[leading - 1] = True
        pairs = np.concatenate([step, step - 1]) * len(self.vocabulary) + np.tile(word, 2)
        pairs = np.unique(pairs[promising[pairs // len(self.vocabulary)]])
        block, word = np.divmod(pairs, len(self.vocabulary))
        heads = np.flatnonzero(np.diff(block, prepend=-1))
        sizes = np.diff(heads, append=len(block))
        number = np.repeat(np.arange(len(heads)), sizes)
        following = np.repeat(heads + sizes, sizes) - np.arange(len(block))
        found = []
        for notice, least in enumerate(self.least):
            common = self.in_prefix[notice, word] & (sizes[number] >= least)
            common &= np.minimum(self.sizes[notice] - self.places[notice, word], following) >= least
            for k in np.unique(number[common]):
                shared = int((self.places[notice, word[heads[k]:heads[k] + sizes[k]]] >= 0).sum())
                if shared >= least:
                    found.append((block[heads[k]], notice, shared / self.sizes[notice]))
        if not found:
            return none, none, none, none
        block, notice, share = map(np.array, zip(*sorted(found)))
        text = np.searchsorted(first_step, block + 1, "right") - 1
        return text, np.maximum(block - first_step[text], 0) * STEP_WORDS, notice, share


def _phrase_places(phrases: list[np.ndarray], hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a phrase's words stand one after the other in one text, and the phrase's number, by place."""
    places, numbers = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for number, words in enumerate(phrases):
        start = np.flatnonzero(hashes[:max(0, len(hashes) - len(words) + 1)] == words[0])
        for k, word in enumerate(words[1:], 1):
            start = start[hashes[start + k] == word]
        start = start[np.searchsorted(bounds, start, "right") == np.searchsorted(bounds, start + len(words) - 1, "right")]
        places.append(start)
        numbers.append(np.full(len(start), number))
    place, number = np.concatenate(places), np.concatenate(numbers)
    order = np.lexsort([number, place])
    return place[order], number[order]


def scan(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Licence phrases and notices in each text (``doc_id``, ``text``).

    ``phrases`` are places of phrases (``word`` from 0, ``label``) and
    ``notices`` are matching blocks (their first ``word``, ``label``, and the
    ``share`` of the notice that they hold), both in text order.  A null or
    empty text has no words and no matches.
    """
    ship_package(documents.sparkSession)
    wanted = Notices(list(notices), lambda words: word_frequencies(documents, words), containment)
    phrase_words = _text_words(list(phrases))
    phrase_labels, notice_labels = pa.array(phrases.values(), pa.string()), pa.array(notices.values(), pa.string())

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in word_groups(batch.column(1), NON_ALPHANUMERIC):
                n_docs = len(group.bounds) - 1
                place, phrase = _phrase_places(phrase_words, group.hashes, group.bounds)
                owner = np.searchsorted(group.bounds, place, "right") - 1
                text, first, notice, share = wanted.matches(group.hashes, group.bounds)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[group.first:group.first + n_docs], pa.array(np.diff(group.bounds)),
                    _lists(owner, n_docs, word=pa.array(place - group.bounds[owner]), label=phrase_labels.take(pa.array(phrase))),
                    _lists(text, n_docs, word=pa.array(first), label=notice_labels.take(pa.array(notice)), share=pa.array(share, pa.float64())),
                ], names=["doc_id", "n_words", "phrases", "notices"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scanned, f"doc_id {kind}, n_words long, phrases array<struct<word:long,label:string>>, notices array<struct<word:long,label:string,share:double>>")


def _lists(owner: np.ndarray, n_docs: int, **fields: pa.Array) -> pa.ListArray:
    """One list of structs for each document; ``owner`` ascends."""
    bounds = pa.array(np.searchsorted(owner, np.arange(n_docs + 1)), pa.int32())
    return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(list(fields.values()), names=list(fields)))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in each document of a folder.

    The score is 1 where a phrase names a licence, else the highest share of a
    notice that a matching block holds, else 0.
    """
    found = scan(read_table(spark, folder, "documents"))

    def labels(*columns: str):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.concat(*[F.col(c) for c in columns]))))

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        labels("phrases.label").alias("base_labels"), labels("phrases.label", "notices.label").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))
