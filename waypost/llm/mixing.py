"""Mixing sources to target weights.

The words of each source form one stream, cut into blocks of a fixed number
of words.  The mix is made of output shards with a fixed number of slots.
How many slots of a shard each source gets is drawn from a multinomial
distribution: the whole part of a source's expected number is certain, the
slots left over are drawn by the fractions, so a source's total strays from
its target by a few blocks only.  A source's slots, counted over all shards,
run through its blocks in a pseudorandom order, with another order for every
pass.  Blocks and slots meet in a join on source and block number.

Targets: sources weigh in the order of their names by the given weights,
repeating; a null source comes last.  Together they get as many words as there
are.  No source is used more than `most_passes` times; what it can't take goes
to the others by weight.  Draws depend on the seed and on the doc_ids alone, so reruns agree.

A null text has no words.  Documents without words take part in nothing and
are reported with size 0.  Rows that repeat a doc_id are mixed as rows of
their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.llm.work import identified, map_texts, saved
from waypost.llm.words import split_words, text_bytes


@dataclass(frozen=True)
class MixSettings:
    """block_words: words of a block; shard_blocks: slots of an output shard."""

    weights: tuple[float, ...] = (1, 2, 3)
    most_passes: int = 3
    block_words: int = 32
    shard_blocks: int = 8192
    #: Documents are laid out in groups of about this size, so that no source's order needs one task.
    group_rows: int = 2048
    seed: int = 20


@dataclass(frozen=True)
class Mix:
    """docs: the input with a number for each row; spans: each row's place in its source's stream; sources: sizes and targets; slots: shard, position, source_id, block."""

    docs: DataFrame
    row: str
    spans: DataFrame
    sources: DataFrame
    slots: DataFrame


def count_words(docs: DataFrame, row: str) -> DataFrame:
    """Per row: doc_id, source and the number of words."""

    def make(batch: pa.RecordBatch) -> dict:
        words = split_words(*text_bytes(batch.column(3)))
        return {"row": batch.column(0), "doc_id": batch.column(1), "source": batch.column(2), "size": pa.array(words.counts, pa.int64())}

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.col(row).alias("row"), "doc_id", F.col("source").cast("string").alias("source"), "text")
    return map_texts(rows, "text", f"row bigint, doc_id {kind}, source string, size bigint", make)


def set_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """One row per source: source_id, source_size, target, blocks, and its number of slots.

    Targets are level * weight up to the cap.  With the sources in order of
    cap / weight, the capped ones come first, so the level follows from
    running sums.
    """
    weight = F.element_at(F.lit(list(map(float, settings.weights))), (F.col("source_id") % len(settings.weights) + 1).cast("int"))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_id", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).cast("bigint"))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(settings.most_passes))
    )
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_id")
    all_rows = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(all_rows) - before) / left
    levels = sources.withColumn("level", level).withColumn("open", F.col("cap") / F.col("weight") > F.col("level"))
    shared = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(all_rows)
    return (
        levels.withColumn("target", F.coalesce(F.least("cap", shared * F.col("weight")), F.col("cap")))
        .withColumn("blocks", F.ceil(F.col("source_size") / settings.block_words))
        .withColumn("slots", F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(0.0))
        .select("source_id", "source", "source_size", "target", "blocks", "slots")
    )


def lay_out(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Add `start`, the number of a row's first word in its source's stream.

    Rows fall into groups by a hash; a running sum over each source's groups
    and one inside each group make the place.
    """
    count = max(1, sizes.count() // settings.group_rows)
    grouped = sizes.withColumn("group", F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id"), F.lit(count)))
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        grouped.groupBy("source", "group")
        .agg(F.sum("size").alias("held"))
        .select("source", "group", F.coalesce(F.sum("held").over(before(["source"], ["group"])), F.lit(0)).alias("group_start"))
    )
    inner = F.coalesce(F.sum("size").over(before(["source", "group"], ["doc_id", "size", "row"])), F.lit(0))
    placed = grouped.withColumn("inner", inner)
    same = placed["source"].eqNullSafe(starts["source"]) & (placed["group"] == starts["group"])
    return placed.join(starts.hint("shuffle_merge"), same).select(
        "row", "doc_id", placed["source"], "size", (F.col("group_start") + F.col("inner")).alias("start")
    )


def draw_counts(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """How many slots of each shard a source gets, with the number it had in earlier shards."""
    total = sources.agg(F.sum("slots")).first()[0] or 0.0
    n_slots = round(total)
    n_shards = -(-n_slots // settings.shard_blocks)
    spark = sources.sparkSession
    shares = sources.where("slots > 0").agg(F.sort_array(F.collect_list(F.struct("source_id", "slots"))).alias("shares"))
    shards = spark.range(n_shards).withColumnRenamed("id", "shard")

    def draw(batches: Iterator[pa.RecordBatch], shares: list) -> Iterator[pa.RecordBatch]:
        ids, p = np.array([s[0] for s in shares]), np.array([s[1] for s in shares]) / total
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                size = min(settings.shard_blocks, n_slots - shard * settings.shard_blocks)
                counts = np.floor(p * size).astype(np.int64)
                rest = np.maximum(p * size - counts, 0)
                if size > counts.sum():
                    counts += np.random.default_rng([settings.seed, shard]).multinomial(size - counts.sum(), rest / rest.sum())
                got = np.flatnonzero(counts)
                first = np.cumsum(counts)[got] - counts[got]
                yield pa.RecordBatch.from_pydict({"shard": np.full(len(got), shard), "source_id": ids[got], "position": first, "n": counts[got]})

    rows = shares.first()["shares"]
    drawn = shards.mapInArrow(lambda b: draw(b, rows), "shard bigint, source_id bigint, position bigint, n bigint")
    earlier = Window.partitionBy("source_id").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return saved(drawn).withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))


def shuffled(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where each index below `size` goes in a pseudorandom permutation that `key` chooses.

    A four-round Feistel network permutes the next larger square power of
    two; a value outside the range is sent through again until it is inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & low
        for k in range(4):
            salt = np.uint64((key * 4 + k + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
            f = (right + salt) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((f ^ (f >> np.uint64(29))) >> np.uint64(7) & low)
        return (left << np.uint64(half)) | right

    out = once(index.astype(np.uint64))
    while (away := out >= size).any():
        out[away] = once(out[away])
    return out.astype(np.int64)


def fill_slots(counts: DataFrame, sources: DataFrame, settings: MixSettings) -> DataFrame:
    """The block of each slot: shard, position, source_id, block.

    A draw above `most_passes` whole passes leaves its slot out.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                slot = np.arange(r["first"], min(r["first"] + r["n"], settings.most_passes * r["blocks"]))
                block = np.empty(len(slot), np.int64)
                for turn in np.unique(slot // r["blocks"]):
                    own = slot // r["blocks"] == turn
                    key = (settings.seed * 1_000_003 + r["source_id"]) * settings.most_passes + int(turn)
                    block[own] = shuffled(slot[own] % r["blocks"], r["blocks"], key)
                same = lambda v, n=len(slot): np.full(n, v, np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"shard": same(r["shard"]), "position": r["position"] + np.arange(len(slot)), "source_id": same(r["source_id"]), "block": block}
                )

    rows = counts.join(sources.select("source_id", "blocks"), "source_id")
    return rows.mapInArrow(fill, "shard bigint, position bigint, source_id bigint, block bigint")


def plan_mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> Mix:
    docs, row = identified(docs)
    sizes = saved(count_words(docs, row))
    sources = saved(set_targets(sizes, settings))
    ids = sources.select("source_id", F.col("source").alias("of"))
    spans = lay_out(sizes, settings).join(ids, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    slots = saved(fill_slots(draw_counts(sources, settings), sources, settings))
    return Mix(docs, row, saved(spans), sources, slots)


def words_taken(mix: Mix, settings: MixSettings = MixSettings()) -> DataFrame:
    """Per document: size, its source's size and target, and how many of its words the mix takes."""
    length = settings.block_words
    uses = mix.slots.groupBy("source_id", "block").agg(F.count(F.lit(1)).alias("uses"))
    last = F.expr(f"(start + size - 1) div {length}")
    parts = (
        mix.spans.where("size > 0")
        .select("row", "source_id", "start", "size", F.explode(F.sequence(F.expr(f"start div {length}"), last)).alias("block"))
        .withColumn("words", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * length) - F.greatest("start", F.col("block") * length))
    )
    taken = parts.join(uses, ["source_id", "block"]).groupBy("row").agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    return (
        mix.spans.join(taken, "row", "left")
        .join(mix.sources.drop("source"), "source_id")
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mixed_blocks(mix: Mix, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mix itself: the words at each slot, one row per document that has part in its block.

    A shard is read in the order of position and word_start.  Texts are joined in
    the same way at every size, so time and disk keep to the size of the input.
    """
    length = settings.block_words

    def make(batch: pa.RecordBatch) -> dict:
        words = split_words(*text_bytes(batch.column("text")))
        source, start, doc = (batch.column(c).to_pylist() for c in ("source_id", "start", "doc_id"))
        out: dict[str, list] = {k: [] for k in ("source_id", "block", "word_start", "doc_id", "n_words", "text")}
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            at = int(a)
            while at < b:
                place = start[i] + at - int(a)
                end = min(int(b), at + length - place % length)
                values = source[i], place // length, place % length, doc[i], end - at
                text = words.data[words.starts[at] : words.ends[end - 1]].tobytes().decode()
                for column, value in zip(out.values(), (*values, text), strict=True):
                    column.append(value)
                at = end
        kinds = [pa.int64(), pa.int64(), pa.int64(), batch.schema.field("doc_id").type, pa.int64(), pa.string()]
        return {k: pa.array(v, kind) for (k, v), kind in zip(out.items(), kinds, strict=True)}

    kind = mix.docs.schema["doc_id"].dataType.simpleString()
    texts = mix.docs.select(F.col(mix.row).alias("row"), "text")
    rows = texts.join(mix.spans.where("size > 0").select("row", "doc_id", "source_id", "start").hint("merge"), "row")
    parts = map_texts(rows, "text", f"source_id bigint, block bigint, word_start bigint, doc_id {kind}, n_words bigint, text string", make)
    return (
        mix.slots.hint("merge").join(parts, ["source_id", "block"])
        .join(mix.sources.select("source_id", "source"), "source_id")
        .select("shard", "position", "word_start", "source", "doc_id", "n_words", "text")
    )


def mix_report(spark, location: str) -> DataFrame:
    """How much of each document a mix of all sources by weights 1, 2, 3, repeating, takes."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "source", "text")
    return words_taken(plan_mix(docs))
