"""Golden cases for cleaning, scoring, ranking, number printing and files.

Every input here is small and built by the test; expected values are worked
out by hand from the rules."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from termweight.functions import numbers
from termweight.functions.numbers import nine_decimal_text, score_text
from termweight.operators import counts as C
from termweight.operators import ranking as R
from termweight.operators import scoring as S
from termweight.operators import tokens as T
from termweight.plans.pipelines import tfidf_pipeline, tfidf_pipeline_from_dirs, wordcount_pipeline
from termweight.sources import files as FS
from termweight.sources.stages import read_stage, write_stage

TOKEN_CASES = [
    ("Hello, WORLD!", ["hello", "world"]),
    ("state-of-the-art", ["state"]),
    ("don't \"quote\" l'homme", ["quote", "homme"]),
    ("end.Start a,b,c,d", ["endstart", "abcd"]),
    ("abc123def 2017 h2o2", ["abcdef"]),
    ("cat cats", ["cats"]),
    ("[note] user@mail.com snake_case a/b/c ####", ["[note]", "user@mailcom", "snake_case", "a/b/c", "####"]),
    ("ÉTÉ Größe ñandú", ["größe", "ñandú"]),
    ("aaaa\xa0bbbb", ["aaaa\xa0bbbb"]),
    ("it’s well—done", ["it’s", "well—done"]),
    ("aaaa\tbbbb\fcccc\r\ndddd", ["aaaa", "bbbb", "cccc", "dddd"]),
    ("aa\x0bbb \x01word\x01", ["aa\x0bbb", "word"]),
    ("\U0001f600\U0001f600 a\U0001f600", ["\U0001f600\U0001f600"]),
    ("İST ΟΔΟΣ", ["i\u0307st", "\u03bf\u03b4\u03bf\u03c2"]),
    ("", []),
    (None, []),
]


def _kept_words(spark, text, stop=()):
    corpus = spark.createDataFrame([("d", text)], "doc_id string, text string")
    stops = spark.createDataFrame([(w,) for w in stop], "word string")
    rows = T.kept_tokens(corpus, stops).orderBy("pos").collect()
    return [r["word"] for r in rows]


@pytest.mark.parametrize("text,expected", TOKEN_CASES)
def test_tokens(spark, text, expected):
    assert _kept_words(spark, text) == expected


def test_stop_words_match_verbatim(spark):
    assert _kept_words(spark, "This with from", ["This", "with ", "from"]) == ["this", "with"]


GOLDEN = [
    ("a.txt", "Apple apple banana.\nThis cherry!"),
    ("b.txt", "banana-cherry with dates"),
    ("c.txt", "Cherry, (cherry) 42"),
    ("d.txt", "elder"),
    ("e.txt", "the cat with 2017"),
]
# word, doc_id, word_count, doc_length, doc_freq, score, score_text, score with N=100, score with real idf
GOLDEN_ROWS = [
    ("elder", "d.txt", 1, 1, 1, 0.698970004, "0.69897", 2.0, 0.698970004),
    ("apple", "a.txt", 2, 4, 1, 0.349485002, "0.349485", 1.0, 0.349485002),
    ("dates", "b.txt", 1, 3, 1, 0.232990001, "0.23299", 0.666666667, 0.232990001),
    ("banana", "b.txt", 1, 3, 2, 0.100343332, "0.100343", 0.566323335, 0.13264667),
    ("banana", "a.txt", 1, 4, 2, 0.075257499, "0.075257", 0.424742501, 0.099485002),
    ("cherry", "a.txt", 1, 4, 3, 0.0, "0", 0.379628485, 0.055462187),
    ("cherry", "b.txt", 1, 3, 3, 0.0, "0", 0.506171313, 0.073949583),
    ("cherry", "c.txt", 2, 2, 3, 0.0, "0", 1.51851394, 0.22184875),
]


@pytest.fixture()
def golden(spark):
    corpus = spark.createDataFrame(GOLDEN, "doc_id string, text string")
    stops = spark.createDataFrame([("this",), ("with",)], "word string")
    return corpus, stops


def _postings(corpus, stops):
    return C.words_per_doc(C.word_count(T.kept_tokens(corpus, stops)))


def test_golden_postings_and_scores(spark, golden):
    postings = _postings(*golden)
    got = {(r["word"], r["doc_id"]): (r["word_count"], r["doc_length"]) for r in postings.collect()}
    assert got == {(w, d): (c, l) for w, d, c, l, *_ in GOLDEN_ROWS}
    for idf, col in (("integer", 5), ("real", 8)):
        scores = {(r["word"], r["doc_id"]): r["score"] for r in S.tfidf_join(postings, 5, idf=idf).collect()}
        assert scores == {(row[0], row[1]): row[col] for row in GOLDEN_ROWS}
    supplied = {(r["word"], r["doc_id"]): r["score"] for r in S.tfidf_join(postings, 100).collect()}
    assert supplied == {(row[0], row[1]): row[7] for row in GOLDEN_ROWS}


def test_window_and_join_scoring_agree(spark, golden):
    postings = _postings(*golden)
    a = sorted(S.tfidf_join(postings, 5).collect())
    b = sorted(S.tfidf_window(postings, 5).collect())
    assert a == b


def test_golden_report_in_order(spark, golden):
    postings = _postings(*golden)
    report = R.score_report(R.cap_per_score(S.tfidf_join(postings, 5))).orderBy("rank").collect()
    assert [(r["rank"], r["score_text"], r["word"], r["doc_id"]) for r in report] == [
        (i + 1, row[6], row[0], row[1]) for i, row in enumerate(GOLDEN_ROWS)
    ]


@pytest.mark.parametrize("bad", [0, -1])
def test_bad_corpus_size_rejected(spark, golden, bad):
    with pytest.raises(ValueError):
        S.tfidf_join(_postings(*golden), bad)


def test_corpus_size_below_doc_freq_rejected(spark, golden):
    out = tempfile.mkdtemp(prefix="golden-")
    with pytest.raises(ValueError):
        tfidf_pipeline(*golden, out, n_docs=2)


def test_supplied_and_counted_pipelines_agree(spark, golden):
    files = spark.createDataFrame(
        [(i, "corpus_a", d, 10) for i, (d, _) in enumerate(GOLDEN)], "file_id long, input_dir string, rel_path string, size_bytes long"
    )
    counted = tfidf_pipeline(*golden, tempfile.mkdtemp(prefix="counted-"), files=files)
    supplied = tfidf_pipeline(*golden, tempfile.mkdtemp(prefix="supplied-"), n_docs=5)
    assert counted.n_docs == 5
    assert counted.report.orderBy("rank").collect() == supplied.report.orderBy("rank").collect()
    lines = spark.read.text(counted.report_path).collect()
    assert [r["value"] for r in lines] == [f"{row[6]}\t{row[0]}\t{row[1]}" for row in GOLDEN_ROWS]


def test_ties_cap_per_score_and_overall_limit(spark):
    words = " ".join("word" + chr(ord("a") + i) for i in range(25))
    corpus = spark.createDataFrame([("t.txt", words), ("u.txt", "solo")], "doc_id string, text string")
    stops = spark.createDataFrame([], "word string")
    scores = S.tfidf_join(_postings(corpus, stops), 2)
    capped = R.score_report(R.cap_per_score(scores)).orderBy("rank").collect()
    assert [r["word"] for r in capped] == ["solo"] + ["word" + chr(ord("a") + i) for i in range(20)]
    top = R.sort_scores(scores, 20).orderBy("rank").collect()
    assert [r["word"] for r in top] == ["solo"] + ["word" + chr(ord("a") + i) for i in range(19)]
    assert top[0]["score"] == 0.301029996
    assert top[1]["score"] == 0.0120412


@pytest.mark.parametrize(
    "value,nine,six",
    [
        (0.0, "0", "0"),
        (0.5, "0.5", "0.5"),
        (1234.5, "1234.5", "1234.5"),
        (1e-10, "0", "0"),
        (0.0000025, "0.0000025", "0.000003"),
        (0.0012345, "0.0012345", "0.001234"),
        (0.0009765625, "0.000976562", "0.000977"),
    ],
)
def test_number_printing(spark, value, nine, six):
    row = spark.createDataFrame([(value,)], "x double").select(
        nine_decimal_text(F.col("x")).alias("n"), score_text(F.col("x")).alias("s")
    ).first()
    assert (row["n"], row["s"]) == (nine, six)


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_numbers_far_from_ties_are_rounded_by_arithmetic(spark):
    made = spark.range(20_000).select((F.rand(3) * F.pow(F.lit(10.0), F.col("id") % 12 - 9)).alias("x"))
    ties = spark.range(2_000).select(((F.col("id") * 7919 + 0.5) / 1e9).alias("x"))
    x = F.col("x")
    by_format = F.call_function("format_number", x, F.lit(numbers.NINE_DECIMALS)).cast("double")
    both = made.union(ties).select(numbers._far_from_tie(x).alias("far"), (numbers.round9(x) == by_format).alias("same"))
    assert both.where("not same").count() == 0
    assert both.where("far").count() > 19_000 and both.where("not far").count() >= 2_000


def test_folder_inputs(spark):
    root = tempfile.mkdtemp(prefix="folders-")
    a, b = os.path.join(root, "a"), os.path.join(root, "b")
    _write(a, "a.txt", b"aaaa\r\nbbbb\rcccc\n")
    _write(a, "b c+d%.txt", b"word")
    _write(a, "bom.txt", b"\xef\xbb\xbfbomword")
    _write(a, "z.gz", gzip.compress(b"zipped"))
    _write(a, "empty.txt", b"")
    _write(a, "_SUCCESS", b"")
    _write(a, ".hidden", b"hide")
    _write(a, "sub/x.txt", b"subfolder")
    _write(b, "a.txt", b"aaaa more")
    lines = FS.read_corpus_dir(spark, a).collect()
    by_doc = {}
    for r in lines:
        by_doc.setdefault(r["doc_id"], []).append(r["text"])
    assert sorted(by_doc["a.txt"]) == ["aaaa", "bbbb", "cccc"]
    assert by_doc["b c+d%.txt"] == ["word"]
    assert by_doc["bom.txt"] == ["bomword"]
    assert by_doc["z.gz"] == ["zipped"]
    assert set(by_doc) == {"a.txt", "b c+d%.txt", "bom.txt", "z.gz"}
    assert FS.count_documents_dir(spark, a) == 5
    assert FS.count_documents_dir(spark, a, b) == 5
    stop_path = os.path.join(root, "stop.txt")
    _write(root, "stop.txt", b"more\n")
    counts = wordcount_pipeline(
        FS.read_corpus_dir(spark, a), FS.read_corpus_dir(spark, b), FS.read_stopword_file(spark, stop_path),
        os.path.join(root, "counts"),
    )
    got = {(r["word"], r["doc_id"]): r["word_count"] for r in counts.collect()}
    assert got[("aaaa", "a.txt")] == 2
    with pytest.raises(FileNotFoundError):
        FS.read_stopword_file(spark, os.path.join(root, "missing.txt"))
    empty = os.path.join(root, "nothing")
    os.makedirs(empty)
    with pytest.raises((ValueError, FileNotFoundError)):
        FS.count_documents_dir(spark, empty)


def test_files_and_table_give_same_report(spark, golden):
    root = tempfile.mkdtemp(prefix="golden-files-")
    folder = os.path.join(root, "in")
    for name, text in GOLDEN:
        _write(folder, name, text.encode("utf-8"))
    _write(root, "stop.txt", b"this\nwith\n")
    from_files = tfidf_pipeline_from_dirs(spark, [folder], os.path.join(root, "stop.txt"), os.path.join(root, "out"))
    from_table = tfidf_pipeline(*golden, os.path.join(root, "out2"), n_docs=5)
    assert from_files.n_docs == 5
    assert from_files.report.orderBy("rank").collect() == from_table.report.orderBy("rank").collect()


def test_stage_round_trip_and_overwrite(spark):
    rows = [("####", "d1", 1), ("null", "d 2", 2), ("back\\slash", "d3", 3)]
    df = spark.createDataFrame(rows, "word string, doc_id string, word_count long")
    path = os.path.join(tempfile.mkdtemp(prefix="stage-"), "counts")
    write_stage(df, path)
    write_stage(df, path)
    back = read_stage(spark, path, "counts").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)
    text = sorted(r["value"] for r in spark.read.text(path).collect())
    assert text == sorted(f"{w}\t{d}\t{c}" for w, d, c in rows)


def test_stage_rejects_tab_in_field(spark):
    df = spark.createDataFrame([("bad\tword", "d", 1)], "word string, doc_id string, word_count long")
    with pytest.raises(Exception):
        write_stage(df, os.path.join(tempfile.mkdtemp(prefix="stage-bad-"), "counts"))
