"""Languages guessed from texts, on made-up rows and on documents not used for learning."""

from __future__ import annotations

from pyspark.sql import functions as F

from termweight.operators import languages as LA
from termweight.plans import jobs


def test_letter_pieces(spark):
    rows = spark.createDataFrame([("Über 7 a",), ("",), (None,)], "text string")
    assert [r[0] for r in rows.select(LA.letter_pieces(F.col("text"))).collect()] == [[" üb", "übe", "ber", "er ", "r a", " a "], [], []]


def test_odd_rows(spark):
    rows = [(1, "de", "der hund und die katze"), (2, "en", "the dog and the cat"), (3, None, "the dogs"), (3, "de", None), (None, "en", "123")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").withColumn("guess", F.lit("other column"))
    found = LA.guess_languages(docs, F.col("lang").isNull()).collect()
    assert sorted(((r["doc_id"] or 0), r["lang"] or "", r["guess"]) for r in found if r["guess"]) == [(1, "de", "de"), (2, "en", "en"), (3, "", "en")]
    assert len(found) == 5
    assert [r["guess"] for r in LA.guess_languages(docs, F.lit(True)).collect()] == [None] * 5


def test_held_out_documents(spark, tables_dir):
    tested = jobs.document_languages(spark, tables_dir).where("held_out AND lang IS NOT NULL AND guess IS NOT NULL")
    right, rows = tested.agg(F.avg((F.col("lang") == F.col("guess")).cast("int")), F.count("*")).first()
    assert rows > 100 and right >= 0.95
