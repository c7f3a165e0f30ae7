"""Benchmark decontamination: finding benchmark passages in training documents.

Words are runs of letters, digits and characters beyond ASCII, with A-Z
lower-cased.  A benchmark item is known by its windows of `window` consecutive
words; a shorter item with any words is one window.  Each window is filed
under its longest word, its anchor.  Every word of every document is looked up
in the set of anchors.  Where one stands, the words around it are compared with
the windows themselves, so a hit is always a real occurrence.  Both sets are
sent to all tasks while they are within `MOST_SENT`, and joined by shuffling
when they are larger.  Only built-in functions run here.

Null texts have no words.  Each row gets its own result, also rows that repeat
a doc_id.  Items with a null id count under an empty id.  Without benchmark
items nothing is contaminated.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.work import identified, numbered, saved, unused

WINDOW = 10
#: Windows sent to every task: at about 100 bytes each, a few hundred MB at most.
MOST_SENT = 2_000_000

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands after the last word of a text; no word holds this character.
TEXT_END = "|"
#: A word before lower-casing, with what follows up to the next one.
RAW_WORD_AND_GAP = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
RAW_LEAD = r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; lower() does the same, and faster, where there is nothing beyond ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def parts_of(text: Column) -> Column:
    """The words in order, with an empty string where a text begins or ends with something else."""
    return F.split(F.coalesce(lower_ascii(text), F.lit("")), NOT_WORD)


def window_at(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every item's distinct windows: item_id, key, length, and the longest word with its place, as the anchor."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.filter(parts_of(F.col("text")), lambda x: x != "").alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    starts = items.where("size(words) > 0").select(
        "item_id", "words", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("start")
    )
    own = F.slice("words", F.col("start") + 1, F.col("length"))
    longest = F.array_max(F.transform(own, lambda word, i: F.struct(F.length(word).alias("chars"), i.alias("offset"), word.alias("anchor"))))
    return starts.select("item_id", "length", window_at(F.col("words"), F.col("start"), F.col("length")).alias("key"), longest.alias("longest")).select(
        "item_id", "length", "key", "longest.anchor", "longest.offset"
    ).distinct()


def find_candidates(docs: DataFrame, row: str, windows: DataFrame) -> DataFrame:
    """Places where a window may start, because its anchor stands there: row, place, offset, length.

    Rows with a null length tell the size of a text: its end, and the empty strings among its parts.
    """
    ends = docs.sparkSession.createDataFrame([(TEXT_END, 0, None), ("", 0, None)], "anchor string, offset int, length int")
    anchors = windows.select("anchor", "offset", "length").distinct().union(ends)
    parts = docs.select(F.col(row).alias("row"), F.posexplode(F.array_append(parts_of(F.col("text")), F.lit(TEXT_END))).alias("place", "anchor"))
    return parts.join(sent_if_small(anchors), "anchor").select("row", "place", "offset", "length")


def sent_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= MOST_SENT else table


def find_hits(docs: DataFrame, row: str, candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Occurrences of windows in texts, compared word by word: row, start, length, key."""
    start = F.col("place") - F.col("offset")
    places = (
        candidates.where(F.col("length").isNotNull() & (start >= 0))
        .groupBy("row")
        .agg(F.collect_set(F.struct(start.alias("start"), "length")).alias("places"))
    )
    texts = docs.select(F.col(row).alias("row"), "text").join(places, "row").select("row", "places", parts_of(F.col("text")).alias("parts"))
    lead = F.when(F.col("parts")[0] == "", 1).otherwise(0)
    found = F.transform(
        "places",
        lambda p: F.struct((p["start"] - lead).alias("start"), p["length"].alias("length"), window_at(F.col("parts"), p["start"], p["length"]).alias("key")),
    )
    return texts.select("row", F.inline(found)).join(sent_if_small(windows.select("key", "length").distinct()), ["key", "length"])


def merged_spans(spans: Column) -> Column:
    """Sorted spans (start, end) with touching and overlapping ones joined."""
    empty = F.array().cast("array<struct<start int, end int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        # try_element_at is null for the first span, and a comparison with null adds the span
        return F.when(span["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.sort_array(spans), empty, add)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, row: str | None = None) -> tuple[DataFrame, DataFrame, str]:
    """Per row of docs: n_words, spans of hit words, n_hit, and the sorted item_ids found.

    Also returns docs with a number for each row, and the number's name there.
    Give that as `row` if docs has one already.
    """
    if row is None:
        docs, row = numbered(docs)
    windows = saved(benchmark_windows(benchmark, window))
    candidates = saved(find_candidates(docs, row, windows))
    hits = saved(find_hits(docs, row, candidates, windows))
    sizes = candidates.where("length is null").groupBy("row").agg((F.max("place") - F.count(F.lit(1)) + 1).alias("n_words"))
    span = F.struct(F.col("start").alias("start"), (F.col("start") + F.col("length")).alias("end"))
    covered = hits.groupBy("row").agg(merged_spans(F.collect_set(span)).alias("spans"))
    items = (
        hits.select("row", "key")
        .distinct()
        .join(windows.select("key", "item_id"), "key")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    n_hit = F.coalesce(F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]), F.lit(0))
    found = (
        sizes.join(covered, "row", "left")
        .join(items, "row", "left")
        .select("row", "n_words", "spans", n_hit.cast("bigint").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    )
    return found, docs, row


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of docs, with all their columns, that hold no benchmark passage."""
    docs, row = identified(docs)
    found = find_contamination(docs, benchmark, window, row)[0]
    return docs.join(saved(found.where("n_hit > 0").select(F.col("row").alias(row))), row, "left_anti").drop(row)


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All rows of docs, with the benchmark passages cut out of their texts."""
    found, docs, row = find_contamination(docs, benchmark, window)
    spans = unused(docs, "spans")
    hit = found.where("n_hit > 0").select(F.col("row").alias(row), F.col("spans").alias(spans))
    pieces = F.regexp_extract_all("text", F.lit(RAW_WORD_AND_GAP), F.lit(0))
    clean = F.filter(pieces, lambda piece, i: ~F.exists(spans, lambda s: (i >= s["start"]) & (i < s["end"])))
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(F.concat(F.regexp_extract("text", RAW_LEAD, 0), F.array_join(clean, "")))
    joined = docs.join(hit, row, "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != row])


def contamination_report(spark, location: str) -> DataFrame:
    """How many words of each document stem from which benchmark items."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    found, docs, row = find_contamination(docs, spark.read.parquet(f"{location}/benchmark.parquet"))
    return docs.select(F.col(row).alias("row"), "doc_id").join(found, "row").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
