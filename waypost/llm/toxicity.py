"""Toxicity scores from gradient-boosted trees over dense text features.

A text is described by a few numbers: how densely it uses terms of an insult
lexicon, plainly and disguised, how close those stand to second-person
pronouns, and its rates of capitals, exclamation marks and other punctuation.
The lexicon has two parts: a short list of English insults, and word stems
that the labelled texts themselves tie to toxic ones, in any language.

Three parts of the labelled sample serve three fits, so none sees its own
rows' answers: stems, trees, and the isotonic calibration that turns the
trees' output into a probability.  The sample is the labelled rows with the
lowest hash of doc_id, `sample_rows` at most.  Everything else covers all texts.

Null and empty texts have all features 0 and get a score like any other.
Labels that are null or belong to no document teach nothing; a doc_id labelled
both ways counts as toxic.  Without labels of both kinds every score is 0.
Every row is scored, also those that repeat a doc_id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from waypost.llm.work import map_texts, saved, unused
from waypost.llm.words import ASCII_LOWER, Words, hash_words, split_words, text_bytes

INSULTS = (
    "clown creep cretin degenerate dimwit disgusting dumb dumbass fool freak garbage idiot idiotic idiots imbecile jerk loser losers "
    "moron moronic morons pathetic pig scum scumbag shithead stupid trash ugly vermin worthless"
).split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos usted ustedes ti tus".split()

#: Everything in ASCII but letters and digits parts words; characters beyond ASCII belong to them.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Digits and signs that stand for letters in disguised words, such as 1d10t.
_DISGUISE = dict(zip("0134578@$!", "oieastbasi", strict=True))
_UNDISGUISED = ASCII_LOWER.copy()
for _sign, _letter in _DISGUISE.items():
    _UNDISGUISED[ord(_sign)] = ord(_letter)
_DISGUISE_SIGNS = np.isin(np.arange(256), [ord(c) for c in _DISGUISE])
_DISGUISED_WORD_ENDS = NOT_WORD & ~np.isin(np.arange(256), [ord(c) for c in "@$!"])

FEATURES = [
    "words", "insults", "insult_rate", "stems", "stem_rate", "stem_weight", "top_stem", "near_you", "you_rate",
    "capital_rate", "exclamation_rate", "punctuation_rate", "disguised", "disguised_rate",
]


@dataclass(frozen=True)
class ToxicitySettings:
    sample_rows: int = 30_000
    stem_lengths: tuple[int, ...] = (4, 5, 6, 7, 8)
    #: A stem enters the lexicon if it is in so many toxic texts, and its log-odds for toxic ones are so high.
    stem_texts: int = 4
    stem_odds: float = 1.5
    stems: int = 5_000
    trees: int = 30
    depth: int = 4
    #: Insults within so many words of a second-person pronoun count as near.
    near_words: int = 5
    threshold: float = 0.7
    seed: int = 9


@dataclass(frozen=True)
class ToxicityModel:
    settings: ToxicitySettings
    stem_hashes: np.ndarray
    stem_weights: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def _hashes(terms: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(terms, pa.string()))
    return np.sort(hash_words(split_words(data, offsets, NOT_WORD)))


def _terms(words: Words, settings: ToxicitySettings) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of the first bytes of the longer ones, and their words."""
    hashes, *stems = hash_words(words, True, settings.stem_lengths)
    longer = [np.flatnonzero(words.ends - words.starts > n) for n in settings.stem_lengths]
    return np.concatenate([hashes, *[h[which] for h, which in zip(stems, longer, strict=True)]]), np.concatenate([np.arange(len(words)), *longer])


def _found(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted array `known`, and where those are."""
    found, at = np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    if len(known):
        # most hashes differ from all known ones in their last bits already
        ends = np.zeros(1 << 16, bool)
        ends[known.astype(np.uint16)] = True
        maybe = np.flatnonzero(ends[hashes.astype(np.uint16)])
        at[maybe] = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
        found[maybe] = known[at[maybe]] == hashes[maybe]
    return found, at


def learn_stems(sample: DataFrame, settings: ToxicitySettings) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and log-odds of the words and stems that mark toxic texts in the sample."""

    def make(batch: pa.RecordBatch) -> dict:
        words = split_words(*text_bytes(batch.column(0)), NOT_WORD)
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        hashes, which = _terms(words, settings)
        pairs = np.unique(np.rec.fromarrays([hashes, words.owners()[which]], names="term,text"))
        terms, at = np.unique(pairs["term"], return_inverse=True)
        counts = [np.bincount(at, weights=w[pairs["text"]], minlength=len(terms)).astype(np.int64) for w in (toxic, 1 - toxic)]
        return {"term": terms.view(np.int64), "toxic": counts[0], "clean": counts[1]}

    n_toxic, n_clean = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    counted = map_texts(sample.select("text", "toxic"), "text", "term bigint, toxic bigint, clean bigint", make)
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (n_clean + 1.0))
    best = (
        counted.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= settings.stem_texts)
        .select("term", odds.alias("odds"))
        .where(F.col("odds") >= settings.stem_odds)
        .orderBy(F.desc("odds"), "term")
        .limit(settings.stems)
        .collect()
    )
    hashes = np.array([r["term"] for r in best], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.array([r["odds"] for r in best], float)[order]


def text_features(column: pa.Array, stem_hashes: np.ndarray, stem_weights: np.ndarray, settings: ToxicitySettings) -> np.ndarray:
    """The numbers named in FEATURES, a row for each text."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    words = split_words(data, offsets, NOT_WORD)
    owner, counts = words.owners(), np.maximum(words.counts, 1)
    per_text = lambda which, weights=None: np.bincount(which, weights=weights, minlength=n)[:n].astype(float)

    hashes, which = _terms(words, settings)
    insult = _found(hashes[: len(words)], _hashes(INSULTS))[0]
    found, at = _found(hashes, stem_hashes)
    weight = np.zeros(len(words))
    if found.any():
        np.maximum.at(weight, which[found], stem_weights[at[found]])
    marked = insult | (weight > 0)
    top = np.zeros(n)
    np.maximum.at(top, owner, weight)

    you = _found(hashes[: len(words)], _hashes(SECOND_PERSON))[0]
    spots = np.flatnonzero(you)
    hits = np.flatnonzero(marked)
    near = np.zeros(len(hits), bool)
    if len(spots) and len(hits):
        for side in (np.searchsorted(spots, hits) - 1, np.searchsorted(spots, hits)):
            spot = spots[np.clip(side, 0, len(spots) - 1)]
            near |= (np.abs(spot - hits) <= settings.near_words) & (owner[spot] == owner[hits])

    # words with letter-like signs inside, read as the letters they stand for
    loose = split_words(data, offsets, _DISGUISED_WORD_ENDS)
    signs = np.concatenate([[0], np.cumsum(_DISGUISE_SIGNS[data])])
    odd = np.flatnonzero(signs[loose.ends] > signs[loose.starts])
    lengths = loose.ends[odd] - loose.starts[odd]
    ends = np.cumsum(lengths)
    letters = data[np.repeat(loose.ends[odd] - ends, lengths) + np.arange(lengths.sum())]
    plain = hash_words(Words(_UNDISGUISED[letters], ends - lengths, ends, np.zeros(1, np.int64)))
    disguised = per_text(loose.owners()[odd][_found(plain, _hashes(INSULTS))[0]])

    share = lambda of: np.diff(np.concatenate([[0], np.cumsum(of)])[offsets]) / np.maximum(np.diff(offsets), 1)
    insults, stems = per_text(owner[insult]), per_text(owner[weight > 0])
    columns = [
        words.counts, insults, insults / counts, stems, stems / counts, per_text(owner, weight), top, per_text(owner[hits[near]]), per_text(owner[you]) / counts,
        share((data >= 65) & (data <= 90)), share(data == ord("!")), share(NOT_WORD[data] & (data > 32)), disguised, disguised / counts,
    ]
    return np.column_stack([np.asarray(c, float) for c in columns])


def with_features(docs: DataFrame, name: str, stem_hashes: np.ndarray, stem_weights: np.ndarray, settings: ToxicitySettings) -> DataFrame:
    """docs with a column `name` of features."""

    def make(batch: pa.RecordBatch) -> dict:
        rows = text_features(batch.column("text"), stem_hashes, stem_weights, settings)
        lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32), rows.ravel())
        return dict(zip(batch.schema.names, batch.columns, strict=True)) | {name: lists}

    schema = StructType([*docs.schema.fields, StructField(name, ArrayType(DoubleType()))])
    return map_texts(docs, "text", schema, make)


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by the CRC-32 of doc_id as text, whose labels no fit may see."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Learn from the labelled documents that are not held out."""
    order = F.xxhash64(F.lit(settings.seed), "doc_id")
    chosen = (
        labels.where(~is_held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(order, "doc_id")
        .limit(settings.sample_rows)
    )
    part = F.pmod(order, F.lit(10))
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", part.alias("part")))
    stems = learn_stems(sample.where("part < 4"), settings)
    rows = saved(with_features(sample.where("part >= 4"), "features", *stems, settings).select("features", "toxic", "part"))
    rows = rows.select(array_to_vector("features").alias("features"), F.col("toxic").cast("double").alias("label"), "part")
    if any(x.select("label").distinct().count() < 2 for x in (rows.where("part < 8"), rows.where("part >= 8"))):
        return ToxicityModel(settings, *stems, None, None)
    trees = GBTClassifier(maxIter=settings.trees, maxDepth=settings.depth, stepSize=0.2, minInstancesPerNode=5, seed=settings.seed).fit(rows.where("part < 8"))
    margin = trees.transform(rows.where("part >= 8")).select("label", vector_to_array("rawPrediction")[1].alias("margin"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label").fit(margin)
    return ToxicityModel(settings, *stems, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """docs with a column `name`: the probability that a text is toxic."""
    if model.trees is None or model.calibration is None:
        return docs.withColumn(name, F.lit(0.0))
    filler = unused(docs, "filler")
    rest = F.struct(F.lit(0).alias(filler), *[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest")
    rows = with_features(docs.select(rest, "text"), "list", model.stem_hashes, model.stem_weights, model.settings)
    margins = model.trees.transform(rows.select("rest", "text", array_to_vector("list").alias("features"))).select(
        "rest", "text", vector_to_array("rawPrediction")[1].alias("margin")
    )
    scored = model.calibration.transform(margins)
    columns = [F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns]
    return scored.select(*columns, F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias(name))


def drop_toxic(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> DataFrame:
    """The rows of docs, with all their columns, that score below the threshold."""
    score = unused(docs, "score")
    scored = score_toxicity(docs, fit_toxicity(docs, labels, settings), score)
    return scored.where(F.col(score) < settings.threshold).drop(score)


def toxicity_report(spark, location: str) -> DataFrame:
    """The toxicity score of each document, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{location}/labels.parquet"))
    scored = score_toxicity(docs, model)
    predicted = (F.col("score") >= model.settings.threshold).cast("int")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))
