"""Centroid clusters, spelling variants and licence statements against plain Python on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from waypost.llm import centroids, licenses, spelling


def plain_clusters(rows, settings):
    kept = {i: [math.floor(settings.scale * x) for x in v] for i, v in rows if v and len(v) == settings.components and all(x is not None and math.isfinite(x) for x in v)}
    drawn = sorted(kept, key=lambda i: hashlib.sha256(f"{settings.draw}{i}".encode()).hexdigest())
    middle = [kept[i] for i in drawn[: settings.centroids]]

    def far(v, c):
        return sum((a - b) ** 2 for a, b in zip(v, c))

    def nearest(v):
        return min(range(len(middle)), key=lambda k: (far(v, middle[k]), k))

    for _ in range(settings.rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v), []).append(v)
        middle = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(middle)]
    return {(i, nearest(v), far(v, middle[nearest(v)])) for i, v in kept.items()}, middle


def test_clusters_equal_plain_rounds(spark):
    draw = random.Random(5)
    # small whole steps make ties between centroids common
    rows = [(i, [draw.randint(-3, 3) / 4 for _ in range(3)]) for i in range(300)]
    rows += [(900, None), (901, [0.5]), (902, [0.1, None, 0.2]), (903, [0.1, float("nan"), 0.2]), (904, [0.1, float("-inf"), 0.2]), (905, [])]
    settings = centroids.ClusterSettings(components=3, scale=4, centroids=7, rounds=4)
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(5).withColumn("cluster", F.lit("extra"))
    found, middle = centroids.cluster_vectors(df, settings)
    expected, plain_middle = plain_clusters(rows, settings)
    assert {tuple(r) for r in found.collect()} == expected
    assert middle.tolist() == plain_middle


def test_few_and_no_vectors(spark):
    settings = centroids.ClusterSettings(components=2)
    df = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id bigint, embedding array<float>")
    found, middle = centroids.cluster_vectors(df, settings)
    assert [tuple(r) for r in found.orderBy("vec_id").collect()] == [(None, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert len(middle) == 3
    assert centroids.cluster_vectors(df.limit(0), settings)[0].isEmpty()


def test_too_large_components_fail(spark):
    df = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id bigint, embedding array<float>")
    with pytest.raises(Exception, match="too large"):
        centroids.cluster_vectors(df, centroids.ClusterSettings(components=2))


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, settings):
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts if t for r in re.findall("[A-Za-zÀ-ÿ]+", t)]
    count = {w: n for w, n in Counter(r for r in runs if len(r) >= settings.least_letters).items() if n >= settings.least_count}
    near = {w: [v for v in count if one_apart(w, v)] for w in count}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= settings.times * count[w] else None
    out = set()
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, count[w], len(near[w]), count.get(form[w])))
    return out


def test_variants_equal_plain_comparison(spark):
    draw = random.Random(8)
    words = []
    for _ in range(60):
        word = "".join(draw.choice("abcÉé") for _ in range(draw.randint(4, 9)))
        for _ in range(draw.randint(1, 12)):
            at = draw.randrange(len(word))
            changed = draw.choice([word, word[:at] + word[at + 1 :], word[:at] + draw.choice("abÉ") + word[at:], word[:at] + "c" + word[at + 1 :]])
            words += [changed] * draw.choice([1, 3, 7, 15])
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "AAAAA", "a" * 3000, "a" * 3001] * 3
    draw.shuffle(words)
    texts = [draw.choice([" ", "1", "\U0001f600", "_"]).join(words[i : i + 9]) for i in range(0, len(words), 9)] + [None, "", "?"]
    settings = spelling.SpellingSettings()
    df = spark.createDataFrame([(t, "extra") for t in texts], "text string, word string")
    found = {tuple(r) for r in spelling.group_variants(df, settings).collect()}
    expected = plain_variants(texts, settings)
    assert found == expected
    assert any(w != root != form for w, form, root, *_ in expected if form)
    assert spelling.group_variants(df.limit(0)).isEmpty()


def test_pivots_are_the_rarest_pair_apart():
    draw = np.random.default_rng(2)
    ranks = draw.integers(0, 30, (300, 7))
    prefix = spelling.prefix_grams(ranks)
    for own, held, (i, j) in zip(ranks, prefix, spelling.choose_pivots(ranks, prefix)):
        assert held.sum() >= 3 and own[held].max() == sorted(own)[2]
        pairs = [own[a] + own[b] for a in np.flatnonzero(held) for b in np.flatnonzero(held) if b - a >= 2]
        assert held[i] and held[j] and j - i >= 2 and own[i] + own[j] == min(pairs)


def plain_notices(text, settings):
    """Labels by comparing every block with every notice."""
    words = licenses.words_of(text or "")
    labels = set()
    notices = [(label, licenses.words_of(t)) for label, texts in settings.notices.items() for t in texts]
    for label, notice in notices:
        size = max(licenses.LEAST_BLOCK, 2 << (len(notice) - 1).bit_length())
        for start in range(0, len(words), size // 2):
            if 100 * len(set(notice) & set(words[start : start + size])) >= settings.containment * len(set(notice)):
                labels.add(label)
    return labels


def test_every_block_over_the_threshold_is_found(spark):
    draw = random.Random(4)
    # made-up notices without common words, so that none gives way to another
    notices = {f"l{k}": [" ".join(f"w{k}x{i}" for i in range(n))] for k, n in enumerate([2, 5, 12, 30, 41])}
    settings = licenses.LicenseSettings(containment=80, notices=notices, phrases={"w0x0 w0x1": "base"})
    texts = []
    for _ in range(300):
        words = [f"other{draw.randint(0, 9)}" for _ in range(draw.randint(0, 90))]
        for k in draw.sample(range(5), 2):
            part = notices[f"l{k}"][0].split()
            part = draw.sample(part, max(1, len(part) - draw.randint(0, len(part) // 3)))
            at = draw.randint(0, len(words))
            words[at:at] = part
        texts.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = {r.doc_id: r for r in licenses.find_licenses(df, settings).collect()}
    for i, text in enumerate(texts):
        base = [m.start() for m in re.finditer(r"\bw0x0 w0x1\b", text)]
        assert found[i].n_base == len(base)
        assert set(filter(None, found[i].labels.split(","))) == plain_notices(text, settings) | ({"base"} if base else set()), text


def test_license_statements(spark):
    rows = [
        (1, "Some text. Licensed under the GNU Lesser General Public License, version 3."),
        (2, "This work is licensed under the GNU General Public License, version 3. MIT\nLicense, mit license"),
        (3, "Licensed under CC BY-NC 4.0."),
        (4, "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
        (5, "Permission is hereby granted, gratis, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
        (6, "a permit license of general use"),
        (7, None),
        (7, ""),
        (8, "The CC. BY É mit licensed " * 5000 + "Apache  LICENSE"),
    ]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id bigint, text string, score string")
    found = sorted(tuple(r) for r in licenses.find_licenses(df).collect())
    assert [r[:1] + r[5:7] for r in found] == [
        (1, "", "lgpl-3.0"),
        (2, "gpl,mit", "gpl,gpl-3.0,mit"),
        (3, "cc-by", "cc-by,cc-by-nc-4.0"),
        (4, "", "cc-by-sa-4.0"),
        (5, "", "mit"),
        (6, "", ""),
        (7, "", ""),
        (7, "", ""),
        (8, "apache,cc-by", "apache,cc-by"),
    ]
    assert found[1][1:5] == (16, 3, 6, 14)
    assert found[7][1:5] == (0, 0, None, None) and found[7][7] == 0.0
    assert found[8][1:5] == (30_002, 5_001, 1, 30_000)
    assert 0.9 <= found[4][7] < 1
    assert licenses.find_licenses(df.limit(0)).isEmpty()
