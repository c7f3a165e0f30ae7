"""Near-duplicate documents by MinHash.

A document is the set of its distinct runs of five words, A-Z lower-cased; one
with fewer words is its whole word sequence.  Two documents are linked when
their sets overlap to at least `similarity`; linked documents, directly or
over others, are one group.

1. Each set is reduced to `bands` times `band_rows` minima of universal hash
   functions.  Documents with the same set form a class; one stands for all.
2. Class representatives that agree in a whole band share a bucket and may be
   linked.  A bucket ties its members to its hub, the member that shares most
   buckets with most others, so it makes as many rows as it has members.  The
   components of these ties are the candidate clusters.  With the defaults, one
   linked pair in a million shares no band.
3. Each member is first compared with one hub.  Edited copies of a text agree
   with it more than with each other, so this connects most of a cluster at the
   cost of one comparison a member.
4. Pairs of a cluster that are still apart are compared: those that these links
   did not connect with the cluster's largest part, with each other and with all
   members.  They are cut into blocks, and each pair of blocks is a task's work of
   its own, so no cluster must fit in one task.  A pair is first judged by the
   share of equal minima, then by the sets themselves.
5. The components of all links are the groups.

Null texts, and texts without words, have an empty set and no links.  Rows that
repeat a doc_id are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.components import connected_components
from waypost.llm.work import identified, map_texts, numbered, saved, without_rows
from waypost.llm.words import Words, hash_runs, hash_words, mix, split_words, text_bytes


@dataclass(frozen=True)
class NearSettings:
    shingle_words: int = 5
    #: In percent, so that the comparison stays in whole numbers.
    similarity: int = 85
    bands: int = 36
    band_rows: int = 7
    #: Members and bytes of sets of a block of a cluster.
    block_rows: int = 256
    block_bytes: int = 16 << 20
    seed: int = 4


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes."""
    hashes = hash_words(words, fold_case=True)
    runs = hash_runs(hashes, length)
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if end - start >= length:
            yield np.unique(runs[start : end - length + 1])
        else:
            yield hash_runs(hashes[start:end], end - start) if end > start else hashes[:0]


def minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function factor * x + shift modulo 2**32 over a set."""
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        values = short[at : at + 1024, None] * factors
        values += shifts
        np.minimum(least, values.min(axis=0), out=least)
    return least


def sketch(docs: DataFrame, row: str, settings: NearSettings) -> DataFrame:
    """Per row: doc_id, the set's size and identity, band keys, and the last byte of each minimum."""
    count = settings.bands * settings.band_rows
    draws = np.random.default_rng(settings.seed).integers(0, 1 << 32, (2, count), dtype=np.uint32)
    factors, shifts = draws[0] | np.uint32(1), draws[1]

    def make(batch: pa.RecordBatch) -> dict:
        sizes, identities, keys, marks = [], [], [], []
        for shingles in shingle_sets(split_words(*text_bytes(batch.column(2))), settings.shingle_words):
            sizes.append(len(shingles))
            identities.append(mix(shingles).sum(dtype=np.uint64).tobytes() + mix(~shingles).sum(dtype=np.uint64).tobytes())
            least = minima(shingles, factors, shifts)
            bands = np.arange(settings.bands, dtype=np.uint64)
            for part in least.reshape(settings.bands, -1).T:
                bands = mix(bands ^ part.astype(np.uint64)) + bands
            keys.append(bands.view(np.int64) if len(shingles) else bands[:0].view(np.int64))
            marks.append(least.astype(np.uint8).tobytes())
        return {
            "row": batch.column(0),
            "doc_id": batch.column(1),
            "n_shingles": pa.array(sizes, pa.int64()),
            "identity": pa.array(identities, pa.binary()),
            "bands": pa.array(keys, pa.list_(pa.int64())),
            "marks": pa.array(marks, pa.binary()),
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row bigint, doc_id {kind}, n_shingles bigint, identity binary, bands array<bigint>, marks binary"
    return map_texts(docs.select(F.col(row).alias("row"), "doc_id", "text"), "text", schema, make)


def hub_ties(classes: DataFrame) -> DataFrame:
    """Each class representative with the hubs of its buckets: row, hub (weight, row)."""
    keys = classes.select("row", F.explode("bands").alias("band"))
    buckets = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = saved(keys.join(buckets, "band"))
    weights = shared.groupBy("row").agg(F.sum("n").alias("weight"))
    hubs = shared.join(weights, "row").groupBy("band").agg(F.max(F.struct("weight", "row")).alias("hub"))
    return shared.join(hubs, "band").select("row", "hub")


def candidate_clusters(ties: DataFrame) -> DataFrame:
    """Clusters of class representatives that share buckets: node, component."""
    inner = connected_components(ties.select(F.col("row").alias("a"), F.col("hub.row").alias("b")))
    return inner.union(inner.select(F.col("component").alias("node"), "component").distinct())


def common_share(left: np.ndarray, right: np.ndarray, similarity: int) -> bool:
    """Whether two sets overlap to `similarity` percent."""
    if 100 * min(len(left), len(right)) < similarity * max(len(left), len(right)):
        return False
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= similarity * (len(left) + len(right) - common)


def hub_links(ties: DataFrame, sets: DataFrame, settings: NearSettings) -> DataFrame:
    """Links (a, b) of the representatives to the weightiest hub of their buckets."""
    pairs = ties.groupBy("row").agg(F.max("hub").alias("hub")).select("row", F.col("hub.row").alias("hub")).where("row != hub")
    own = sets.select("row", F.col("shingles").alias("left"))
    hubs = sets.select(F.col("row").alias("hub"), F.col("shingles").alias("right"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(i)] for i in (2, 3)]
            found = pa.array([common_share(*pair, settings.similarity) for pair in zip(*sides, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(found)

    return pairs.join(own, "row").join(hubs, "hub").select("row", "hub", "left", "right").mapInArrow(confirm, "a bigint, b bigint")


def block_links(group: pa.Table, settings: NearSettings) -> pa.Table:
    """Links between the members of one block, or of two, that connect what was apart."""
    rows, block, part = (group[name].to_numpy() for name in ("row", "block", "part"))
    order = np.lexsort((rows, block))
    rows, block, part = rows[order], block[order], part[order]
    column = group["shingles"].combine_chunks() if isinstance(group["shingles"], pa.ChunkedArray) else group["shingles"]
    sets = [np.frombuffer(column[int(i)].as_buffer(), np.uint64) for i in order]
    sizes = np.array([len(s) for s in sets])
    marks = np.frombuffer(b"".join(group["marks"][int(i)].as_py() for i in order), np.uint8).reshape(len(rows), -1)
    wanted = settings.similarity / 100
    # five standard deviations below the threshold
    least_equal = wanted - 5 * np.sqrt(wanted * (1 - wanted) / marks.shape[1])
    # members of one part are connected from the start
    parent = np.unique(part, return_index=True, return_inverse=True)
    parent = parent[1][parent[2]]

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links = []
    one_block = block[0] == block[-1]
    for i in range(len(rows)):
        first = i + 1 if one_block else int(np.searchsorted(block, block[i], "right"))
        sized = 100 * np.minimum(sizes[first:], sizes[i]) >= settings.similarity * np.maximum(sizes[first:], sizes[i])
        near = np.flatnonzero(sized & ((marks[first:] == marks[i]).mean(axis=1) >= least_equal)) + first
        for j in near:
            a, b = root(i), root(int(j))
            if a != b and common_share(sets[i], sets[j], settings.similarity):
                parent[b] = a
                links.append((rows[i], rows[j]))
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def rest_links(members: DataFrame, settings: NearSettings) -> DataFrame:
    """Links (a, b) between the parts of each cluster, enough to connect all that belongs together.

    members: row, component, part, marks, shingles.
    """

    def blocks(name: str) -> Column:
        return F.greatest(F.ceil(F.sum("n") / settings.block_rows), F.ceil(F.sum("bytes") / settings.block_bytes)).alias(name)

    sizes = saved(members.groupBy("component", "part").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("shingles")).alias("bytes")))
    largest = sizes.groupBy("component").agg(F.max(F.struct("n", "part")).alias("largest"))
    sides = sizes.join(largest, "component").withColumn("main", F.col("part") == F.col("largest.part"))
    main = sides.where("main").groupBy("component", F.col("part").alias("main_part")).agg(blocks("main_blocks"))
    rest = sides.where("not main").groupBy("component").agg(blocks("rest_blocks"))
    placed = members.join(main.join(rest, "component"), "component")
    # blocks of the largest part count down from -1, the others up from 0
    drawn = F.xxhash64("row")
    is_main = F.col("part") == F.col("main_part")
    block = F.when(is_main, -1 - F.pmod(drawn, F.col("main_blocks"))).otherwise(F.pmod(drawn, F.col("rest_blocks")))
    others = F.when(is_main, F.sequence(F.lit(0).cast("bigint"), F.col("rest_blocks") - 1)).otherwise(F.sequence(-F.col("main_blocks"), F.col("rest_blocks") - 1))
    pairs = F.transform("others", lambda other: F.struct(F.least("block", other).alias("left"), F.greatest("block", other).alias("right")))
    work = placed.select("row", "component", "part", "marks", "shingles", block.alias("block"), others.alias("others"))
    work = work.select("row", "component", "part", "marks", "shingles", "block", F.inline(pairs))
    return work.groupBy("component", "left", "right").applyInArrow(lambda g: block_links(g, settings), "a bigint, b bigint")


def confirmed_links(docs: DataFrame, row: str, sketches: DataFrame, ties: DataFrame, settings: NearSettings) -> DataFrame:
    """Links (a, b) between class representatives, enough to connect all that belongs together."""
    clusters = saved(candidate_clusters(ties))
    texts = docs.select(F.col(row).alias("node"), "text").join(clusters.select("node"), "node", "left_semi")

    def make(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(split_words(*text_bytes(batch.column(1))), settings.shingle_words)
        return {"row": batch.column(0), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())}

    sets = saved(map_texts(texts, "text", "row bigint, shingles binary", make))
    links = saved(hub_links(ties, sets, settings))
    parts = connected_components(links)
    members = (
        sets.join(clusters.withColumnRenamed("node", "row"), "row")
        .join(parts.select(F.col("node").alias("row"), F.col("component").alias("part")), "row", "left")
        .join(sketches.select("row", "marks"), "row")
        .select("row", "component", F.coalesce("part", "row").alias("part"), "marks", "shingles")
    )
    return links.union(rest_links(members, settings))


def group_near_copies(docs: DataFrame, settings: NearSettings = NearSettings(), row: str | None = None) -> tuple[DataFrame, DataFrame, str]:
    """Per row: doc_id, n_shingles, component_id (the group's smallest doc_id), and whether it is the row that stays.

    Also returns docs with a number for each row, and the number's name there.
    Give that as `row` if docs has one already.
    """
    if row is None:
        docs, row = numbered(docs)
    sketches = saved(sketch(docs, row, settings))
    filled = sketches.where("n_shingles > 0")
    classes = saved(filled.groupBy("identity").agg(F.min("row").alias("class"), F.min(F.struct("doc_id", "row")).alias("least")))
    heads = filled.join(classes.select(F.col("class").alias("row")), "row", "left_semi")
    groups = connected_components(confirmed_links(docs, row, sketches, saved(hub_ties(heads)), settings))
    owners = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "identity", "least", F.coalesce("component", "class").alias("component")
    )
    firsts = owners.groupBy("component").agg(F.min("least").alias("first"))
    found = owners.join(firsts, "component").select("identity", "first")
    linked = sketches.select("row", "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("identity")).alias("identity")).join(found, "identity", "left")
    return (
        linked.select(
            "row",
            "doc_id",
            "n_shingles",
            F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
            F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("stays"),
        ),
        docs,
        row,
    )


def drop_near_copies(docs: DataFrame, settings: NearSettings = NearSettings()) -> DataFrame:
    """The rows of docs, with all their columns: one of each group, the one with the smallest doc_id."""
    docs, row = identified(docs)
    found = group_near_copies(docs, settings, row)[0]
    return without_rows(docs, row, found.where("not stays"))


def near_report(spark, location: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    found = group_near_copies(docs)[0]
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
