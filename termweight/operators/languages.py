"""The language of a text, guessed from its letters.

Texts are counted by their pieces of three characters, spaces between words included.
A naive Bayes model learns how often each language uses which piece. Pieces are
hashed to a fixed number of features, so the model has one size for any corpus.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweight.functions.text import normalize, token_array
from termweight.session import stored


def letter_pieces(text: Column, size: int = 3) -> Column:
    """All runs of ``size`` characters of ``text``, with one space before, between and after its words."""
    padded = F.concat(F.lit(" "), F.array_join(token_array(normalize(text)), " "), F.lit(" "))
    return F.coalesce(F.regexp_extract_all(padded, F.lit(f"(?=(.{{{size}}}))"), F.lit(1)), F.array().cast("array<string>"))


def guess_languages(docs: DataFrame, held_out: Column, features: int = 1 << 15) -> DataFrame:
    """doc_id, lang, held_out, guess and certainty for every row of ``docs``.

    The model learns from rows with a ``lang`` and a text that are not
    ``held_out``; ``lang`` has no part in a guess. ``certainty`` is the
    probability of the guess. A text without words, or a table without anything
    to learn from, has a null guess.
    """
    rows = docs.select("doc_id", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"), letter_pieces(F.col("text")).alias("pieces"))
    counted = HashingTF(numFeatures=features, inputCol="pieces", outputCol="features").transform(rows)
    known = (F.size("pieces") > 0).alias("known")
    # Learning reads the counts several times, and they are much smaller than the pieces.
    counted = stored(counted.select("doc_id", "lang", "held_out", known, "features"), "letter-counts")
    lessons = counted.where(~F.col("held_out") & F.col("lang").isNotNull() & F.col("known"))
    nothing = F.lit(None)
    if lessons.isEmpty():
        return counted.select("doc_id", "lang", "held_out", nothing.cast("string").alias("guess"), nothing.cast("double").alias("certainty"))
    languages = StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc").fit(lessons)
    model = NaiveBayes(smoothing=0.1).fit(languages.transform(lessons).select("features", "label"))
    named = IndexToString(inputCol="prediction", outputCol="guess", labels=languages.labels)
    guessed = named.transform(model.transform(counted))
    certainty = F.when(F.col("known"), F.array_max(vector_to_array("probability")))
    return guessed.select("doc_id", "lang", "held_out", F.when(F.col("known"), F.col("guess")).alias("guess"), certainty.alias("certainty"))
