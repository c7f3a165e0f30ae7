"""The pipeline's stages on stored documents: what each must remove is gone, and the mix consists of what is left."""

import re

import corpus_pipeline
from waypost.llm.work import saved

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def windows(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 10]) for i in range(len(words) - 9)}


def test_each_stage_takes_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = [{r.doc_id: r.text for r in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = saved(stage(spark, docs, folder))
        assert kept.columns == docs.columns
        docs = kept
        texts.append({r.doc_id: r.text for r in docs.collect()})
        assert texts[-1].items() <= texts[-2].items()
    _, copies, near, clean = texts[1:]
    assert len({(t or "").translate(LOWER) for t in copies.values()}) == len(copies)
    sets = [s for s in map(shingles, near.values()) if s]
    assert not [1 for i, a in enumerate(sets) for b in sets[:i] if 100 * len(a & b) >= 80 * len(a | b)]
    passages = set().union(*(windows(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()))
    assert {i for i, t in near.items() if windows(t) & passages} == near.keys() - clean.keys()
    mix = saved(corpus_pipeline.STAGES[-1][1](spark, docs, folder))
    assert not mix.isEmpty()
    assert corpus_pipeline.run(spark, folder).count() == mix.count()
