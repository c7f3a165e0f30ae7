"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is the value of its bytes as a polynomial, modulo two
primes.  The polynomial of a concatenation follows from those of its parts:
the right one is shifted by the left one's length and added.  A text is
therefore hashed chunk by chunk with memory for one chunk, and a text that is
stored or read in parts gets the same fingerprint as in one piece.

Equal fingerprints are only candidates.  The texts of each candidate group are
compared chunk by chunk: the smallest and the largest content at each chunk
position must be the same.  These are plain aggregates, combined before the
shuffle, so a group that holds a third of all rows costs no task more than
its own share.  A group that fails the comparison is split by its texts'
SHA-256.

Texts count as equal when they are identical after lower-casing A-Z.  Null
counts as empty, so null and empty texts form one group.  Of equal texts the
row with the largest doc_id stays, a null doc_id being the smallest; of rows
that repeat a doc_id and its text one stays.
"""

from __future__ import annotations

import hashlib
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.work import identified, map_texts, saved, without_rows
from waypost.llm.words import ASCII_LOWER, text_bytes

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_315_423_911, 987_654_323)
#: So many products of a byte and a power below 2**31 add up below 2**63.
HASH_CHUNK = 1 << 16
COMPARE_CHUNK = 1 << 18

KEY = ["print_a", "print_b", "n_bytes"]


def _powers(base: int, prime: int) -> np.ndarray:
    out = [1]
    for _ in range(HASH_CHUNK - 1):
        out.append(out[-1] * base % prime)
    return np.array(out, dtype=np.int64)


def chunk_value(chunk: np.ndarray, powers: np.ndarray, prime: int) -> int:
    """The polynomial of at most HASH_CHUNK bytes; bytes count from 1, so leading zeros matter."""
    return int(np.dot(chunk.astype(np.int64) + 1, powers[: len(chunk)])) % prime


def joined(left: tuple[int, int], right: tuple[int, int], base: int, prime: int) -> tuple[int, int]:
    """(value, length) of a concatenation from those of its two parts."""
    return (left[0] + pow(base, left[1], prime) * right[0]) % prime, left[1] + right[1]


def fingerprints(docs: DataFrame, row: str, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Per row: doc_id, the two values, the length and the SHA-256 of the normalised text."""

    def make(batch: pa.RecordBatch) -> dict:
        tables = make.__dict__.setdefault("tables", [_powers(b, p) for b, p in zip(BASES, primes, strict=True)])
        data, offsets = text_bytes(batch.column(2))
        data = ASCII_LOWER[data]
        values: list[list[int]] = [[], []]
        digests = []
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            digests.append(hashlib.sha256(data[start:end]).hexdigest())
            for k, (base, prime, powers) in enumerate(zip(BASES, primes, tables, strict=True)):
                whole = (0, 0)
                for at in range(start, end, HASH_CHUNK):
                    chunk = data[at : min(end, at + HASH_CHUNK)]
                    whole = joined(whole, (chunk_value(chunk, powers, prime), len(chunk)), base, prime)
                values[k].append(whole[0])
        return {
            "row": batch.column(0),
            "doc_id": batch.column(1),
            "print_a": pa.array(values[0], pa.int64()),
            "print_b": pa.array(values[1], pa.int64()),
            "n_bytes": pa.array(np.diff(offsets)),
            "text_sha256": pa.array(digests, pa.string()),
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row bigint, doc_id {kind}, print_a bigint, print_b bigint, n_bytes bigint, text_sha256 string"
    return map_texts(docs.select(F.col(row).alias("row"), "doc_id", "text"), "text", schema, make)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unequal_groups(docs: DataFrame, row: str, prints: DataFrame) -> DataFrame:
    """Keys of the groups with equal fingerprints whose texts differ somewhere."""
    shared = prints.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1 and n_bytes > 0")
    members = saved(prints.join(shared.drop("n"), KEY).select("row", *KEY)).hint("merge")
    texts = docs.select(F.col(row).alias("row"), lower_ascii(F.col("text")).cast("binary").alias("content"))
    # each text is cut before anything is sorted, so that every byte moves once
    part = f"substring(content, int(chunk * {COMPARE_CHUNK} + 1), {COMPARE_CHUNK})"
    parts = F.expr(f"transform(sequence(0L, (n_bytes - 1) div {COMPARE_CHUNK}), chunk -> {part})")
    chunks = texts.join(members, "row").select(*KEY, F.posexplode(parts).alias("chunk", "part"))
    ends = chunks.groupBy(*KEY, "chunk").agg(F.min("part").alias("least"), F.max("part").alias("most"))
    return ends.where("least != most").select(*KEY).distinct()


def find_copies(docs: DataFrame, primes: tuple[int, int] = PRIMES) -> tuple[DataFrame, DataFrame, str]:
    """Groups of equal texts.

    Returns the copies (row, doc_id, keep_id, group_size, kept, text_sha256),
    docs with a number for each row, and the number's name there.
    """
    docs, row = identified(docs)
    prints = saved(fingerprints(docs, row, primes))
    split = saved(unequal_groups(docs, row, prints)).withColumn("split", F.lit(True))
    keyed = prints.join(split, KEY, "left").withColumn("content", F.when(F.col("split"), F.col("text_sha256")).otherwise("")).drop("split")
    groups = saved(
        keyed.groupBy(*KEY, "content").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    )
    copies = keyed.join(groups, [*KEY, "content"]).select(
        "row",
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )
    return copies, docs, row


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of docs, with all their columns, without further copies of a text."""
    copies, docs, row = find_copies(docs)
    return without_rows(docs, row, copies.where("not kept"))


def copies_report(spark, location: str) -> DataFrame:
    """Which documents are copies, and which row of each group of equal texts stays."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return find_copies(docs)[0].drop("row")
