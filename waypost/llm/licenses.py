"""Licence statements in documents: set phrases, and notices that are nearly complete.

Phrases are found word for word.  Notices may be reworded a little: a text block
states a notice when it holds at least `containment` of the notice's distinct
words.  Blocks are runs of words that overlap by half.  They are at least twice as
long as the notice, so every notice lies wholly in one of them.

Finding all such pairs of block and notice is a set-similarity join:

1. The words of all notices get one order by their frequency in the whole corpus,
   rare ones first.  Other words can't add to an overlap and are left out.
2. A block that holds enough of a notice has one of its rarest words: of w words,
   n of which are needed, one of the first w - n + 1, its prefix.  Blocks without
   any such word are skipped at once.
3. Blocks too short for a notice are dropped (length filter).  The others meet
   notices over a shared prefix word, unless too few words follow it on either
   side (position filter).
4. The overlap of the remaining pairs is counted in full.

Notices of related licences share most words, so one may match just because the
other stands there.  It then gives way to the other if that matches more fully, or
as fully with more words.

Null and empty texts have no words, no labels and score 0.  Each row gets its own
result, also rows that repeat a doc_id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.words import Words, hash_words, split_words, text_bytes
from waypost.llm.work import map_texts, saved

#: All of ASCII but digits and letters.
SEPARATORS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

#: Phrase and label; a phrase must stand word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label and usual notices of a licence.
NOTICES = {
    "agpl-3.0": ["licensed under the GNU Affero General Public License version 3"],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ],
    "cc-by-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl-2.0": ["licensed under the GNU General Public License version 2"],
    "gpl-3.0": ["licensed under the GNU General Public License version 3"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl-3.0": ["licensed under the GNU Lesser General Public License version 3"],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}

#: Words of the shortest blocks.
LEAST_BLOCK = 32


@dataclass(frozen=True)
class LicenseSettings:
    #: In percent.  A notice of fewer than ten distinct words must be there in full.
    containment: int = 90
    phrases: dict[str, str] = field(default_factory=lambda: PHRASES)
    notices: dict[str, list[str]] = field(default_factory=lambda: NOTICES)


def words_of(text: str) -> list[str]:
    """The words of a short text, as they are cut from documents."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def hashes_of(texts: list[str]) -> np.ndarray:
    """The hash of each text, taken as a word."""
    return hash_words(split_words(*text_bytes(pa.array(texts, pa.string())), SEPARATORS), fold_case=True)


@dataclass
class Notice:
    label: str
    tokens: list[int]
    needed: int
    #: Words of a block that may hold this notice.
    block: int

    @property
    def prefix(self) -> list[int]:
        return self.tokens[: len(self.tokens) - self.needed + 1]


def document_words(batch: pa.RecordBatch, column: int) -> tuple[Words, np.ndarray]:
    words = split_words(*text_bytes(batch.column(column)), SEPARATORS)
    return words, hash_words(words, fold_case=True)


def positions_in(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands in `known`, or -1."""
    order = np.argsort(known)
    at = np.minimum(np.searchsorted(known[order], hashes), len(known) - 1)
    return np.where(known[order][at] == hashes, order[at], -1)


def frequency_order(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """The vocabulary by its number of occurrences in all documents, the rarest word first."""
    known = hashes_of(vocabulary)

    def count(batch: pa.RecordBatch) -> dict:
        found = positions_in(known, document_words(batch, 0)[1])
        totals = np.bincount(found[found >= 0], minlength=len(known))
        return {"word": pa.array(np.arange(len(known)), pa.int32()), "n": pa.array(totals, pa.int64())}

    counts = map_texts(docs.select("text"), "text", "word int, n bigint", count).groupBy("word").agg(F.sum("n").alias("n")).collect()
    totals = {r.word: r.n for r in counts}
    return [w for _, w in sorted((totals.get(i, 0), w) for i, w in enumerate(vocabulary))]


def ranked_notices(settings: LicenseSettings, ranks: dict[str, int]) -> list[Notice]:
    made = []
    for label, texts in settings.notices.items():
        for words in map(words_of, texts):
            tokens = sorted({ranks[w] for w in words})
            needed = -(-len(tokens) * settings.containment // 100)
            made.append(Notice(label, tokens, needed, max(LEAST_BLOCK, 2 << (len(words) - 1).bit_length())))
    return made


def blocks_of(ranks: np.ndarray, size: int, prefix: np.ndarray, least: int) -> Iterator[list[int]]:
    """Known words of a document's blocks that hold a prefix word and at least `least` words."""
    step = size // 2
    rare = np.flatnonzero(np.isin(ranks, prefix)) // step
    for number in np.union1d(rare, np.maximum(rare - 1, 0)).tolist():
        tokens = np.unique(ranks[number * step : number * step + size])
        tokens = tokens[tokens >= 0]
        if len(tokens) >= least:
            yield tokens.tolist()


def scan(docs: DataFrame, settings: LicenseSettings, order: list[str], notices: list[Notice]) -> DataFrame:
    """Per document: its words, the places of phrases, and the blocks that may hold a notice."""
    known = hashes_of(order)
    phrases = [(hashes_of(words_of(p)), label) for p, label in settings.phrases.items()]
    sizes = {n.block: [m for m in notices if m.block == n.block] for n in notices}
    filters = {size: (np.unique([t for n in own for t in n.prefix]), min(n.needed for n in own)) for size, own in sizes.items()}

    def make(batch: pa.RecordBatch) -> dict:
        words, hashes = document_words(batch, 2)
        ranks = positions_in(known, hashes)
        last = np.repeat(words.bounds[1:], words.counts)
        starts, labels = [], []
        for phrase, label in phrases:
            at = np.flatnonzero(hashes == phrase[0])
            at = at[at + len(phrase) <= last[at]]
            for i, part in enumerate(phrase[1:], 1):
                at = at[hashes[at + i] == part]
            starts.append(at)
            labels.append(np.full(len(at), label, object))
        places = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        named = np.concatenate(labels) if labels else np.zeros(0, object)
        rising = np.argsort(places, kind="stable")
        places, named = places[rising], named[rising]
        cuts = np.searchsorted(places, words.bounds)
        rows = {"n_base": [], "first_word": [], "last_word": [], "base": [], "blocks": []}
        for begin, end, low, high in zip(words.bounds[:-1], words.bounds[1:], cuts[:-1], cuts[1:], strict=True):
            rows["n_base"].append(int(high - low))
            rows["first_word"].append(int(places[low] - begin) if high > low else None)
            rows["last_word"].append(int(places[high - 1] - begin) if high > low else None)
            rows["base"].append(sorted(set(named[low:high])))
            rows["blocks"].append(
                [{"size": size, "tokens": t} for size, (prefix, least) in filters.items() for t in blocks_of(ranks[begin:end], size, prefix, least)]
            )
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("size", pa.int32()), ("tokens", pa.list_(pa.int32()))]))]
        return {"row": batch.column(0), "doc_id": batch.column(1), "n_words": pa.array(words.counts, pa.int64())} | {
            name: pa.array(values, kind) for (name, values), kind in zip(rows.items(), kinds, strict=True)
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"row bigint, doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base array<string>, blocks array<struct<size:int,tokens:array<int>>>"
    )
    return map_texts(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "text", schema, make)


def matching_notices(scanned: DataFrame, notices: list[Notice]) -> DataFrame:
    """Notices that a document's blocks state: row, label, share of the notice's words."""
    spark = scanned.sparkSession
    sets = [set(n.tokens) for n in notices]
    rows = []
    for k, n in enumerate(notices):
        alike = [i for i, other in enumerate(sets) if i != k and len(other & sets[k]) >= n.needed]
        rows.append((k, n.label, n.block, n.tokens, n.needed, alike, [i for i in alike if sets[k] < sets[i]]))
    table = spark.createDataFrame(rows, "notice int, label string, size int, words array<int>, needed int, alike array<int>, wider array<int>")
    prefixes = table.select("*", F.posexplode(F.expr("slice(words, 1, size(words) - needed + 1)")).alias("notice_at", "token"))
    blocks = scanned.select("row", F.posexplode("blocks").alias("block", "found")).select("row", "block", "found.size", "found.tokens")
    starts = blocks.select("*", F.posexplode("tokens").alias("block_at", "token"))
    enough = F.least(F.size("tokens") - F.col("block_at"), F.size("words") - F.col("notice_at")) + F.least("block_at", "notice_at") >= F.col("needed")
    met = starts.join(F.broadcast(prefixes), ["size", "token"]).where(enough)
    common = F.size(F.array_intersect("tokens", "words"))
    stated = met.where(common >= F.col("needed")).select(
        "row", "block", F.struct("notice", "label", "alike", "wider", (common / F.size("words")).alias("share")).alias("match")
    )
    # at most one entry for each notice
    by_block = stated.groupBy("row", "block").agg(F.collect_set("match").alias("matches"))
    best = F.expr(
        "filter(matches, m -> not exists(matches, o -> array_contains(m.alike, o.notice)"
        " and (o.share > m.share or o.share = m.share and array_contains(m.wider, o.notice))))"
    )
    return by_block.select("row", F.inline(best)).select("row", "label", "share")


def find_licenses(docs: DataFrame, settings: LicenseSettings = LicenseSettings()) -> DataFrame:
    """Per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    n_base counts the places of phrases; first_word and last_word say where the
    first and the last of them start.  The score is 1 for a document with a
    phrase, else the largest share of a notice found in it.
    """
    vocabulary = sorted({w for texts in settings.notices.values() for t in texts for w in words_of(t)})
    order = frequency_order(docs, vocabulary)
    notices = ranked_notices(settings, {w: i for i, w in enumerate(order)})
    scanned = saved(scan(docs, settings, order, notices))
    stated = matching_notices(scanned, notices).groupBy("row").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    labels = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    return scanned.drop("blocks").join(stated, "row", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def license_report(spark, location: str) -> DataFrame:
    """Licences that each document states."""
    return find_licenses(spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text"))
