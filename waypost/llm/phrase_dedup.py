"""Removing repeated passages with Aho-Corasick automata.

A passage repeats when `window` consecutive words of a document also stand in
a document with a smaller doc_id.  Every word of such a window is removed.

1. Recurring phrases.  From every window's short phrases of `phrase` words, the
   one with the smallest hash is kept, so equal windows keep equal phrases.  A
   phrase seen in two documents makes the windows around it candidates.
2. Confirmed passages.  Candidate windows found in two documents recur.  The
   document with the smallest doc_id owns such a window.  Runs of its windows
   are cut out as passages, for each shard of documents where they recur.
3. Automata.  Each shard of documents compiles one automaton from the passages
   sent to it and streams its documents through it.  A passage goes in as short
   blocks of words, so many that each window holds a whole one.  Where a
   block seems to be, document and passage are compared word by word, and equal
   runs of `window` words or more are removed.

So a document meets only the automaton of its own shard, which holds only what
recurs there.  Counts are combined per slice of texts before each shuffle; a
passage that a third of all documents share arrives once per shard.

Null texts have no words.  A null doc_id counts as the smallest one.  Rows with
the same doc_id remove nothing from each other.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.work import map_texts, numbered, saved
from waypost.llm.words import Words, hash_runs, hash_words, run_starts, split_words, text_bytes


@dataclass(frozen=True)
class PhraseSettings:
    window: int = 13
    phrase: int = 6
    #: Text of a shard of documents.
    shard_bytes: int = 8 << 20

    #: Words of the blocks that go into an automaton.
    block: int = 5

    @property
    def stride(self) -> int:
        """From block to block, so that every window of a passage holds a whole one."""
        return self.window - self.block + 1


def window_hashes(words: Words, settings: PhraseSettings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, the windows' hashes, and the hashes of their chosen phrases."""
    hashes = hash_words(words)
    starts = np.flatnonzero(run_starts(words, settings.window))
    if not len(starts):
        return starts, hashes[:0], hashes[:0]
    phrases = hash_runs(hashes, settings.phrase)
    chosen = phrases[: len(hashes) - settings.window + 1].copy()
    for i in range(1, settings.window - settings.phrase + 1):
        np.minimum(chosen, phrases[i : i + len(chosen)], out=chosen)
    return starts, hash_runs(hashes, settings.window)[starts], chosen[starts]


def first_and_last(keys: np.ndarray, docs: np.ndarray, shards: np.ndarray) -> dict:
    """Per key and shard, the smallest and the largest doc_id."""
    order = np.lexsort((docs, shards, keys))
    keys, docs, shards = keys[order], docs[order], shards[order]
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = (keys[1:] != keys[:-1]) | (shards[1:] != shards[:-1])
    at = np.flatnonzero(new)
    return {"key": keys[at[:-1]].view(np.int64), "shard": shards[at[:-1]], "first": docs[at[:-1]], "last": docs[at[1:] - 1]}


#: Letters of a word in the automata.
LETTERS = 3

SEEN = "key bigint, shard bigint, first bigint, last bigint"


def recurring(seen: DataFrame) -> DataFrame:
    """Keys found in two documents: their first doc_id, its shard, and all their shards."""
    return (
        seen.groupBy("key")
        .agg(F.min(F.struct("first", "shard")).alias("owner"), F.max("last").alias("last"), F.collect_set("shard").alias("shards"))
        .where("owner.first < last")
        .select("key", "owner.first", F.col("owner.shard").alias("owner"), "shards")
    )


def batch_words(table: pa.Table) -> Words:
    return split_words(*text_bytes(table["text"]))


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether values are in the sorted array `known`."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def find_phrases(docs: DataFrame, settings: PhraseSettings) -> DataFrame:
    def make(batch: pa.RecordBatch) -> dict:
        words = split_words(*text_bytes(batch.column("text")))
        starts, _, phrases = window_hashes(words, settings)
        keep = np.ones(len(starts), bool)
        keep[1:] = phrases[1:] != phrases[:-1]  # neighbours mostly keep the same phrase
        keep[1:] |= words.owners()[starts][1:] != words.owners()[starts][:-1]
        owner = words.owners()[starts[keep]]
        return first_and_last(phrases[keep], batch.column("order").to_numpy()[owner], batch.column("shard").to_numpy()[owner])

    return map_texts(docs.select("order", "shard", "text"), "text", SEEN, make)


def find_windows(docs: DataFrame, phrases: DataFrame, settings: PhraseSettings) -> DataFrame:
    """Windows around recurring phrases."""

    def make(texts: pa.Table, known: pa.Table) -> pa.Table:
        words = batch_words(texts)
        starts, windows, chosen = window_hashes(words, settings)
        found = is_in(chosen, np.sort(known["key"].to_numpy().view(np.uint64)))
        owner = words.owners()[starts[found]]
        return pa.table(first_and_last(windows[found], texts["order"].to_numpy()[owner], texts["shard"].to_numpy()[owner]))

    sent = phrases.select("key", F.explode("shards").alias("shard"))
    return docs.select("order", "shard", "text").groupBy("shard").cogroup(sent.groupBy("shard")).applyInArrow(make, SEEN)


def cut_passages(docs: DataFrame, windows: DataFrame, settings: PhraseSettings) -> DataFrame:
    """Texts of recurring runs of windows, from their owner, for each shard where they recur: shard, first, passage."""

    def make(texts: pa.Table, owned: pa.Table) -> pa.Table:
        words = batch_words(texts)
        starts, hashes, _ = window_hashes(words, settings)
        keys = owned["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        docs_of = texts["order"].to_numpy()[words.owners()[starts]]
        at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
        own = np.flatnonzero((keys[at] == hashes) & (owned["first"].to_numpy()[order][at] == docs_of)) if len(keys) else np.zeros(0, np.int64)
        lists = owned["shards"].combine_chunks() if isinstance(owned["shards"], pa.ChunkedArray) else owned["shards"]
        ends = lists.offsets.to_numpy()
        low, count = ends[order[at[own]]], np.diff(ends)[order[at[own]]]
        start, doc = np.repeat(starts[own], count), np.repeat(docs_of[own], count)
        shard = lists.values.to_numpy()[np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
        sort = np.lexsort((start, shard))
        start, doc, shard = start[sort], doc[sort], shard[sort]
        new = np.ones(len(start) + 1, bool)
        new[1:-1] = (start[1:] != start[:-1] + 1) | (shard[1:] != shard[:-1]) | (doc[1:] != doc[:-1])
        edges = np.flatnonzero(new)
        first, last = edges[:-1], edges[1:] - 1
        pieces = [words.data[words.starts[start[a]] : words.ends[start[b] + settings.window - 1]].tobytes().decode() for a, b in zip(first, last, strict=True)]
        return pa.table({"shard": shard[first], "first": doc[first], "passage": pa.array(pieces, pa.string())})

    return (
        docs.select("order", "shard", "text")
        .groupBy("shard")
        .cogroup(windows.select("key", "first", "owner", "shards").groupBy("owner"))
        .applyInArrow(make, "shard bigint, first bigint, passage string")
    )


def word_bytes(words: Words, start: int, end: int) -> list[bytes]:
    return words.data[words.starts[start] : words.ends[end - 1]].tobytes().split() if end > start else []


def spelled(hashes: np.ndarray) -> str:
    """Every word as LETTERS letters out of 64, taken from its hash.

    Automata read these instead of the words: they are shorter, and two words
    rarely begin alike, which keeps the automaton's branches short.
    """
    shifts = np.arange(LETTERS, dtype=np.uint64) * np.uint64(6)
    return ((hashes[:, None] >> shifts) % np.uint64(64) + np.uint64(48)).astype(np.uint8).tobytes().decode("latin-1")


def repeated_words(words: Words, order: np.ndarray, passages: pa.Table, settings: PhraseSettings) -> np.ndarray:
    """Which words lie in a passage of a document with a smaller doc_id."""
    covered = np.zeros(len(words), bool)
    if not passages.num_rows:
        return covered
    known = split_words(*text_bytes(passages["passage"]))
    known_hashes, hashes, firsts = hash_words(known), hash_words(words), passages["first"].to_numpy()
    known_text, text = spelled(known_hashes), spelled(hashes)
    blocks: dict[str, list] = {}
    for k, (a, b) in enumerate(zip(known.bounds[:-1].tolist(), known.bounds[1:].tolist(), strict=True)):
        for i in range(a, b - settings.block + 1, settings.stride):
            blocks.setdefault(known_text[LETTERS * i : LETTERS * (i + settings.block)], []).append((k, i))
    automaton = ahocorasick.Automaton()
    for block, places in blocks.items():
        automaton.add_word(block, places)
    automaton.make_automaton()
    for d, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        if b - a < settings.window:
            continue
        compared = set()
        for end, places in automaton.iter(text[LETTERS * a : LETTERS * b]):
            last, within = divmod(end, LETTERS)
            if within != LETTERS - 1:
                continue
            at = int(a) + last + 1 - settings.block
            if covered[max(a, at + settings.block - settings.window) : min(b, at + settings.window)].all():
                continue  # every window around this block is removed already
            for k, place in places:
                if firsts[k] >= order[d] or (k, at - place) in compared:
                    continue
                compared.add((k, at - place))
                low = max(a, known.bounds[k] + at - place)
                high = min(b, known.bounds[k + 1] + at - place)
                same = np.concatenate([[False], hashes[low:high] == known_hashes[low - at + place : high - at + place], [False]])
                turns = np.flatnonzero(same[1:] != same[:-1])
                for x, y in zip(turns[::2], turns[1::2], strict=True):
                    if y - x >= settings.window:
                        covered[low + x : low + y] = True
    return covered


def strip_passages(docs: DataFrame, passages: DataFrame, settings: PhraseSettings) -> DataFrame:
    """Per row: its number of words, how many are removed, and the words that stay, joined by spaces."""

    def make(texts: pa.Table, sent: pa.Table) -> pa.Table:
        words = batch_words(texts)
        covered = repeated_words(words, texts["order"].to_numpy(), sent, settings)
        removed = np.concatenate([[0], np.cumsum(covered)])[words.bounds]
        kept = []
        for a, b, n in zip(words.bounds[:-1], words.bounds[1:], np.diff(removed), strict=True):
            parts = word_bytes(words, a, b)
            kept.append(b" ".join(parts if not n else itertools.compress(parts, ~covered[a:b])))
        return pa.table({"row": texts["row"], "n_words": words.counts, "n_removed": np.diff(removed), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return docs.groupBy("shard").cogroup(passages.groupBy("shard")).applyInArrow(make, "row bigint, n_words bigint, n_removed bigint, kept_text string")


def remove_repeats(docs: DataFrame, settings: PhraseSettings = PhraseSettings()) -> tuple[DataFrame, DataFrame, str]:
    """Per row: n_words, n_removed and kept_text.  Also the numbered copy of docs and the number's name there."""
    docs, row = numbered(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // settings.shard_bytes + 1
    order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))
    placed = docs.select(F.col(row).alias("row"), order.alias("order"), F.pmod(F.xxhash64(row), F.lit(shards)).alias("shard"), "text")
    phrases = saved(recurring(find_phrases(placed, settings)))
    windows = saved(recurring(find_windows(placed, phrases, settings)))
    passages = saved(cut_passages(placed, windows, settings))
    return strip_passages(placed, passages, settings), docs, row


def repeats_report(spark, location: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    found, docs, row = remove_repeats(docs)
    digests = found.select("row", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
    return docs.select(F.col(row).alias("row"), "doc_id").join(digests, "row").drop("row")
