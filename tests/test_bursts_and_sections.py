"""Bursts, sections and copy changes against plain searches."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from termweight.operators.bursts import best_runs, word_bursts
from termweight.operators.changes import copy_changes
from termweight.operators.sections import best_cuts, subject_sections
from termweight.plans import jobs


def test_best_runs_equal_a_search_of_all_choices():
    draw = np.random.default_rng(1)
    gains = draw.normal(0, 2, (60, 9))
    value = lambda row, held: row[held].sum() - 1.5 * (held & ~np.r_[False, held[:-1]]).sum()
    for row, held in zip(gains, best_runs(gains, 1.5)):
        most = max(value(row, np.array(choice, bool)) for choice in product((0, 1), repeat=9))
        assert value(row, held) == pytest.approx(most)


def test_planted_burst_is_found(spark):
    day = lambda i: dt.date(2026, 3, 1) + dt.timedelta(i)
    days = spark.createDataFrame([(day(i), 40) for i in range(30) if i != 12], "day date, d bigint")
    rows = [("often", day(i), 25) for i in range(30) if i != 12] + [("storm", day(i), 12) for i in (10, 11, 13)] + [("storm", day(20), 1), ("rare", day(3), 1)]
    found = word_bursts(spark.createDataFrame(rows, "word string, day date, r bigint"), days).collect()
    assert [(r["word"], r["first_day"], r["last_day"], r["documents"]) for r in found] == [("storm", day(10), day(13), 36)]
    p = 37 / (29 * 40)
    assert found[0]["strength"] == pytest.approx(36 * math.log(2) + 84 * math.log((1 - 2 * p) / (1 - p)))
    assert word_bursts(spark.createDataFrame([], "word string, day date, r bigint"), days.limit(0)).count() == 0


def _cost(lines: list[list[int]], cuts: tuple[int, ...]) -> float:
    words = [w for line in lines for w in line]
    total = 0.0
    for a, b in zip(cuts, [*cuts[1:], len(lines)]):
        own = Counter(w for line in lines[a:b] for w in line)
        m = sum(own.values())
        total += math.log(len(words)) + sum(n * math.log((m + len(set(words))) / (n + 1)) for n in own.values())
    return total


def test_best_cuts_equal_a_search_of_all_cuts():
    draw = random.Random(3)
    for _ in range(60):
        subject = [draw.randint(0, 4) * draw.randint(0, 1) for _ in range(8)]
        lines = [[s * 3 + draw.randint(0, 3) for _ in range(draw.randint(1, 9))] for s in subject]
        least = min(_cost(lines, (0, *(i for i, cut in enumerate(choice, 1) if cut))) for choice in product((0, 1), repeat=7))
        assert _cost(lines, tuple(best_cuts(lines))) == pytest.approx(least)


def test_joined_texts_are_cut_at_the_joint(spark):
    ships, bread = "harbour vessel captain anchor " * 6, "flour yeast oven dough " * 6
    text = "\r\n".join(["1.", ships, "", ships, ships, "--", bread, bread, bread, ""])
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "a\rb"), (5, "harbour\rthe\n")], "doc_id bigint, text string")
    stop = spark.createDataFrame([("vessel",)], "word string")
    found = sorted(tuple(r) for r in subject_sections(docs, stop).collect())
    assert found == [(1, 1, 0, 5), (1, 2, 6, 8), (5, 1, 0, 1)]


def test_words_of_sections_reach_python_as_numbers(spark):
    docs = spark.createDataFrame([(1, "harbour vessel\nflour yeast")], "doc_id bigint, text string")
    stop = spark.createDataFrame([], "word string")
    given = subject_sections(docs, stop)._jdf.queryExecution().analyzed().children().head().schema()
    types = {f.name(): f.dataType().simpleString() for f in given.fields()}
    assert types == {"doc_id": "bigint", "n_lines": "int", "line_nos": "array<int>", "words": "array<bigint>"}


def test_sections_cover_every_text(spark, small_tables_dir):
    rows = sorted(tuple(r) for r in jobs.subject_sections(spark, small_tables_dir).collect())
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").collect()}
    assert len({r[0] for r in rows}) > 100
    for before, row in zip([(None,) * 4, *rows], rows):
        new = row[0] != before[0]
        assert row[1:3] == ((1, 0) if new else (before[1] + 1, before[3] + 1)) and row[3] >= row[2]
        if not new:
            continue
        last = max(r[3] for r in rows if r[0] == row[0])
        text = texts[row[0]].replace("\r\n", "\n").replace("\r", "\n")
        assert last + 1 == len(text.split("\n")) - text.endswith("\n")


def test_changes_of_copies(spark):
    lines = {"a": ["x", "y", "y", ""], "b": ["y", "x", "", "Y"], "c": ["", "y", "x", "y"], "d": ["x"]}
    corpus = spark.createDataFrame([(d, t) for d, texts in lines.items() for t in texts], "doc_id string, text string")
    groups = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "a")], "doc_id string, component string")
    found = sorted(tuple(r) for r in copy_changes(corpus, groups).collect())
    assert found == [("b", "a", "Y", 1, 0), ("b", "a", "y", 1, 2)]


def test_no_text_moves_when_repeated_lines_are_dropped(spark, small_tables_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        corpus = jobs.corpus_scan(spark, small_tables_dir)
        plan = corpus._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        ids = jobs.TB.read_table(spark, small_tables_dir, "corpus_lines").where(jobs.TB.is_corpus_file(jobs.F.col("rel_path")))
        assert corpus.count() == ids.select("line_id").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
