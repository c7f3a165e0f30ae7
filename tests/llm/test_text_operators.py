"""Text operators against plain Python statements of their results, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from waypost.llm import decontaminate, exact_dedup, mixing, near_dedup, phrase_dedup

DOCS = "doc_id bigint, text string, source string, ROW_NUMBER int, shard string"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[tuple]:
    """Random word texts with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    words = ["the", "of", "ÉTÉ", "été", "Straße", "and"] + ["".join(rng.choices("aeioubdgklmnrst", k=rng.randint(3, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = text(220), text(20)
    texts = [base, base.upper(), None, "", "   \n\t ", "one", "One", "two words here", f"{passage}", text(30_000), ".,;! lead and trail !!"]
    for _ in range(40):
        edited = base.split(" ")
        for _ in range(rng.randint(1, 7)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append(" ".join(edited))
    texts += [f"{text(rng.randint(0, 60))}\n{passage}\t{text(rng.randint(0, 60))}" for _ in range(25)]
    texts += [text(rng.randint(1, 200)) for _ in range(30)]
    texts += rng.choices(texts, k=20)
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, rng.choice(["a", "a", "a", "b", "c", None]), 7, "x") for i, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def lowered(text):
    return (text or "").translate(LOWER)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (2, 3)])
def test_exact_copies(docs, rows, primes):
    """Tiny primes make unequal texts collide; the comparison has to part them."""
    groups = defaultdict(list)
    for r in rows:
        groups[lowered(r[1])].append(r[0])
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    copies = exact_dedup.find_copies(docs, primes)[0]
    assert by_id(copies, "keep_id", "group_size", "kept", "text_sha256") == expected


def test_fingerprints_join():
    base, prime = exact_dedup.BASES[0], exact_dedup.PRIMES[0]
    powers = exact_dedup._powers(base, prime)
    data = np.frombuffer(b"one text in two parts", np.uint8)
    value = lambda part: (exact_dedup.chunk_value(part, powers, prime), len(part))
    for cut in range(len(data) + 1):
        assert exact_dedup.joined(value(data[:cut]), value(data[cut:]), base, prime) == value(data)


def test_repeated_rows_and_null_ids_leave_one(spark):
    table = spark.createDataFrame([(1, "A b"), (1, "A b"), (None, "a B"), (None, None), (3, "")], "doc_id bigint, text string")
    kept = exact_dedup.drop_copies(table)
    assert sorted(map(tuple, kept.collect())) == [(1, "A b"), (3, "")]


def test_near_copies(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        w = SPACED.findall(lowered(t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = by_id(near_dedup.group_near_copies(docs)[0], "n_shingles", "component_id")
    assert found == {i: (len(sets[i]), group[i]) for i in ids}
    small_blocks = near_dedup.NearSettings(block_rows=8)
    assert by_id(near_dedup.group_near_copies(docs, small_blocks)[0], "n_shingles", "component_id") == found


def test_corpus_keeps_no_near_copies(spark):
    words = [f"w{i}" for i in range(104)]
    changed = lambda n: " ".join(words[: 104 - n] + [f"x{i}" for i in range(n)])
    # 100 runs of five words each; the second text shares 90 of 110 with the first, the third 60 of 141
    table = spark.createDataFrame([(1, changed(0)), (2, changed(10)), (3, "other " + changed(40))], "doc_id bigint, text string")
    assert {r["doc_id"] for r in corpus_pipeline.without_near_copies(spark, table, "").collect()} == {1, 3}


def test_links_outside_a_cluster_s_largest_part(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("aeioubdgklmnrst", k=5)) for _ in range(900)]
    rows = []
    for _ in range(3):
        text = rng.choices(words, k=150)
        for _ in range(25):  # each text is a small change of an earlier one, so most pairs aren't linked
            rows.append(text)
            text = rng.choice(rows[-4:]).copy()
            at = rng.randrange(140)
            text[at : at + 3] = rng.choices(words, k=3)
    sets = [{tuple(t[i : i + 5]) for i in range(146)} for t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id bigint, text string")
    for size in (4, 256):
        found = near_dedup.group_near_copies(docs, near_dedup.NearSettings(block_rows=size))[0].collect()
        assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_repeated_passages(docs, rows):
    first, texts = {}, sorted((i, SPACED.findall(t or "")) for i, t, *_ in rows)
    windows = lambda w: [tuple(w[k : k + 13]) for k in range(len(w) - 12)]
    for i, w in texts:
        for x in windows(w):
            first.setdefault(x, i)
    expected = {}
    for i, w in texts:
        out = {k + j for k, x in enumerate(windows(w)) if first[x] < i for j in range(13)}
        expected[i] = (len(w), len(out), " ".join(x for k, x in enumerate(w) if k not in out))
    small_shards = phrase_dedup.PhraseSettings(shard_bytes=20_000)
    for settings in (phrase_dedup.PhraseSettings(), small_shards):
        found, numbered, row = phrase_dedup.remove_repeats(docs, settings)
        joined = numbered.select(F.col(row).alias("row"), "doc_id").join(found, "row")
        assert by_id(joined, "n_words", "n_removed", "kept_text") == expected


def test_benchmark_passages(spark, docs, rows):
    passage = next(t for i, t, *_ in rows if t and len(t.split()) == 20)
    items = [(1, passage), (20, passage.upper()), (3, "two words HERE"), (4, None), (5, "!!"), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    known = [("" if i is None else str(i), WORDS.findall(lowered(t))) for i, t in items]
    expected = {}
    for i, t, *_ in rows:
        w, hit, found = WORDS.findall(lowered(t)), set(), set()
        for item, words in known:
            n = min(10, len(words))
            for k in range(len(words) - n + 1 if n else 0):
                for at in range(len(w) - n + 1):
                    if w[at : at + n] == words[k : k + n]:
                        hit |= set(range(at, at + n))
                        found.add(item)
        expected[i] = (len(w), len(hit), sorted(found))
    found, numbered, row = decontaminate.find_contamination(docs, benchmark)
    joined = numbered.select(F.col(row).alias("row"), "doc_id").join(found, "row")
    assert by_id(joined, "n_words", "n_hit", "item_ids") == expected
    cleaned = by_id(decontaminate.remove_passages(docs, benchmark), "text")
    text = {r[0]: r[1] for r in rows}
    assert all((cleaned[i][0] == text[i]) == (e[1] == 0) for i, e in expected.items())


def test_mix_follows_the_targets(docs, rows):
    settings = mixing.MixSettings(block_words=16, shard_blocks=128)
    mix = mixing.plan_mix(docs, settings)
    taken = mixing.words_taken(mix, settings).collect()
    sizes = {i: len(SPACED.findall(t or "")) for i, t, *_ in rows}
    assert {r["doc_id"]: r["size"] for r in taken} == sizes
    assert all(r["taken"] <= 3 * r["size"] for r in taken)
    totals, targets = Counter(), {}
    for r in taken:
        totals[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(totals[s] - t) <= 0.05 * t + 64 for s, t in targets.items())
    again = mixing.words_taken(mixing.plan_mix(docs.repartition(5), settings), settings)
    assert by_id(again, "taken") == {r["doc_id"]: (r["taken"],) for r in taken}
    blocks = mixing.mixed_blocks(mix, settings).groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in blocks} == {r["doc_id"]: r["taken"] for r in taken if r["taken"]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, source string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert exact_dedup.drop_copies(none).columns == none.columns
    assert near_dedup.drop_near_copies(none).isEmpty()
    assert phrase_dedup.remove_repeats(none)[0].isEmpty()
    assert decontaminate.drop_contaminated(none, items).isEmpty()
    assert mixing.words_taken(mixing.plan_mix(none)).isEmpty()
