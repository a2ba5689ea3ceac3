"""Toxicity scores from gradient-boosted trees over dense features.

The labelled documents first give a lexicon: words and beginnings of words that
toxic texts use far more often than others, in whatever language. A text then
becomes a short vector: how densely such words occur, how near they stand to a
second person, how much of the text is capitals or punctuation, and how often
letters are replaced to hide a word. Boosted trees learn from these vectors, and
an isotonic fit on labelled rows that the trees have not seen turns their output
into probabilities.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from termweight.llm.text import few_at_a_time, utf8
from termweight.session import checkpoint_root, work_dir

SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton vous votre tú usted vosotros ustedes".encode().split())

_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_UNMASKED = bytes.maketrans(b"013457@$!", b"oieastasi")
_MASKS = b"*.-_~^"
_CAPITALS, _SMALL = bytes(range(65, 91)), bytes(range(97, 123))
_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

FEATURES = (
    "words", "telling", "telling_density", "distinct_telling", "telling_near_you", "you_density", "capitals",
    "capital_words", "marks", "shouts", "hidden_telling", "masked_words", "mean_weight", "top_weight", "top_weights",
)
_STEMS = (4, 6, 8)
_TELLING, _LEAST, _PRIOR = 1.1, 3, 2.0
_FOLDS = 3


def forms(word: bytes) -> list[bytes]:
    """What a lexicon may know of a word: itself, and its beginnings."""
    return [word + b"$", *(word[:n] for n in _STEMS if len(word) >= n)]


def _plain_words(lowered: bytes) -> list[bytes]:
    return lowered.translate(_PLAIN).split()


class Lexicon:
    """Weights of forms; a word has the largest of its forms' weights, or 0."""

    def __init__(self, weights: dict[bytes, float]) -> None:
        self.weights = weights
        self.known: dict[bytes, float] = {}

    def weight(self, word: bytes) -> float:
        if (found := self.known.get(word)) is None:
            if len(self.known) > 100_000:  # only saves time
                self.known.clear()
            found = self.known[word] = max(0.0, *(self.weights.get(form, 0.0) for form in forms(word)))
        return found


def features(text: bytes, lexicon: Lexicon) -> list[float]:
    """The values named in ``FEATURES`` for a UTF-8 text; all 0 if it is empty."""
    raw = text.split()
    if not raw:
        return [0.0] * len(FEATURES)
    lowered = text.lower()
    plain = _plain_words(lowered)
    kinds = set(plain)
    weights = {word: weight for word in kinds if (weight := lexicon.weight(word))}
    found = {word for word, weight in weights.items() if weight >= _TELLING}
    top = sorted(weights.values(), reverse=True)
    telling = near = 0
    if found:
        at = [i for i, word in enumerate(plain) if word in found]
        telling = len(at)
        near = sum(not SECOND_PERSON.isdisjoint(plain[max(0, i - 4) : i + 5]) for i in at)
    you = sum(map(plain.count, kinds & SECOND_PERSON))
    masked = hidden = 0
    for word in set(lowered.split()):
        if not word.isalpha() and len(word) > 2 and word.isascii():
            inner = word.strip(_MARKS)
            bare = inner.translate(_UNMASKED, _MASKS)
            if bare != inner and bare.isalpha() and not inner.isdigit():
                masked += 1
                hidden += lexicon.weight(bare) >= _TELLING
    size, n = len(text), len(raw)
    capitals = size - len(text.translate(None, _CAPITALS))
    small = size - len(text.translate(None, _SMALL))
    return [
        float(np.log1p(n)), float(telling), telling / n, float(len(found)), near / n, you / n,
        capitals / max(1, capitals + small), sum(map(bytes.isupper, raw)) / n,
        (size - len(text.translate(None, _MARKS))) / size, (text.count(b"!") + text.count(b"?")) / n,
        float(hidden), masked / n, sum(top) / max(1, len(kinds)), top[0] if top else 0.0, sum(top[:5]),
    ]


def _form_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many different words of toxic and other texts have each form."""
    for batch in few_at_a_time(batches):
        counts: dict[tuple[int, int], Counter] = defaultdict(Counter)
        for text, toxic, fold in zip(batch["text"], batch["toxic"], batch["fold"]):
            counts[fold, int(toxic)].update([form for word in set(_plain_words(text.lower())) for form in forms(word)])
        for (fold, toxic), found in counts.items():
            yield pd.DataFrame({"form": list(found), "fold": fold, "toxic": toxic, "n": list(found.values())})


def learned_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Lexicons from ``sample`` (text, toxic, fold): one without each fold, so
    that a row's features owe nothing to its own label, and then one of all.

    A weight is the logarithm of how much more often toxic texts have a form
    than if labels did not matter; rare forms are drawn towards 0.
    """
    counts = sample.select("text", "toxic", "fold").mapInPandas(_form_counts, "form binary, fold int, toxic int, n bigint")
    part = lambda toxic, fold: F.sum(F.when((F.col("toxic") == toxic) & (F.col("fold") == fold), F.col("n")).otherwise(0))
    sums = [part(toxic, fold).alias(f"n{toxic}_{fold}") for toxic in (0, 1) for fold in range(_FOLDS)]
    checkpoint_root(sample.sparkSession)
    forms_ = counts.groupBy("form").agg(*sums).checkpoint()
    columns = forms_.columns[1:]
    totals = np.array(forms_.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in columns)).first(), float).reshape(2, _FOLDS)
    toxic = sum(F.col(f"n1_{fold}") for fold in range(_FOLDS))
    both = sum(F.col(c) for c in columns)
    share = totals[1].sum() / max(1.0, totals.sum())
    # The sample is bounded, and so is what it says more than by chance.
    telling = forms_.where((toxic >= _LEAST) & (toxic + _PRIOR > 1.5 * (both * F.lit(float(share)) + _PRIOR))).toPandas()
    names, table = telling["form"].map(bytes), telling[columns].to_numpy(float).reshape(-1, 2, _FOLDS)
    found = []
    for left_out in [*range(_FOLDS), None]:
        folds = [fold for fold in range(_FOLDS) if fold != left_out]
        own, whole = table[:, :, folds].sum(axis=2), totals[:, folds].sum(axis=1)
        expected = own.sum(axis=1) * whole[1] / max(1.0, whole.sum())
        weights = np.log((own[:, 1] + _PRIOR) / (expected + _PRIOR))
        found.append(Lexicon({name: float(w) for name, w in zip(names, weights) if w > 0}))
    return found


def feature_column(lexicons: list[Lexicon], which: Column, column: str = "text") -> Column:
    """The feature vector of a text column by the lexicon numbered in ``which``;
    null counts as empty."""

    @F.pandas_udf(ArrayType(DoubleType()))
    def found(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([features(bytes(text), lexicons[number]) for text, number in zip(texts, numbers)], dtype=object)

    return found(utf8(column), which)


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; without them (no labels, or labels of one
    kind only) every text gets ``prior``."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """doc (all columns of a row) and toxicity (0 to 1)."""
        doc = F.struct(*docs.columns).alias("doc")
        if self.lexicon is None or self.trees is None or self.calibration is None:
            return docs.select(doc, F.lit(self.prior).alias("toxicity"))
        vector = array_to_vector(feature_column([self.lexicon], F.lit(0)))
        raw = self.trees.transform(docs.select(doc, vector.alias("vector")))
        scored = self.calibration.transform(raw.select("doc", vector_to_array("probability")[1].alias("raw")))
        # The isotonic fit is a staircase; a little of the raw value keeps the order within a step.
        value = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.99 * F.col("calibrated") + 0.01 * F.col("raw")))
        return scored.select("doc", value.alias("toxicity"))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """text, toxic, fold and calibrates (one row in four) of about ``max_rows``
    labelled documents at most, picked by a hash of doc_id. Rows without a label
    are left out; of repeated labels of a document the highest counts."""
    spark = docs.sparkSession
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    place = F.pmod(F.xxhash64(F.lit("labels"), "doc_id"), F.lit(1_000_000))
    share = min(1.0, max_rows / max(1, known.count()))
    folds = [(F.floor(place / 4) % _FOLDS).cast("int").alias("fold"), (place % 4 == 0).alias("calibrates")]
    known = known.where(place < int(1_000_000 * share)).select("doc_id", "toxic", *folds)
    path = work_dir(spark, "labelled")
    # ``known`` has about max_rows short rows at most, so the texts need not move.
    docs.select("doc_id", utf8().alias("text")).join(F.broadcast(known), "doc_id").drop("doc_id").write.parquet(path)
    return spark.read.parquet(path)


def learned(docs: DataFrame, labels: DataFrame, max_rows: int = 40_000, trees: int = 20, depth: int = 4) -> ToxicityModel:
    """A model from the labels of documents that are not held out, at most about
    ``max_rows`` of them. A quarter calibrates the trees' output."""
    sample = labelled_sample(docs, labels, max_rows)
    n, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    prior = float(toxic / n) if n else 0.0
    if prior in (0, 1) or sample.where("not calibrates").select("toxic").distinct().count() < 2:
        return ToxicityModel(prior)
    lexicons = learned_lexicons(sample)
    path = work_dir(sample.sparkSession, "toxicity")
    sample.select("toxic", "calibrates", feature_column(lexicons, F.col("fold")).alias("vector")).write.parquet(path)
    rows = sample.sparkSession.read.parquet(path).withColumn("vector", array_to_vector("vector")).repartition(8)
    learner = GBTClassifier(
        featuresCol="vector", labelCol="toxic", maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=5,
        maxBins=64, seed=7,
    )
    model = learner.fit(rows.where("not calibrates"))
    outputs = model.transform(rows).select("toxic", "calibrates", vector_to_array("probability")[1].alias("raw"))
    held = outputs.where("calibrates")
    steps = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(held if held.take(1) else outputs)
    return ToxicityModel(prior, lexicons[-1], model, steps)


def held_out() -> Column:
    """One document in five, by a checksum of its id, never teaches the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) for every
    row of ``docs``. Null and empty texts are scored like any other."""
    scored = learned(docs, labels).score(docs.select("doc_id", "text")).select("doc.doc_id", F.col("toxicity").alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose score reaches 0.5, other columns as they were."""
    return learned(docs, labels).score(docs).where(F.col("toxicity") < 0.5).select("doc.*")
