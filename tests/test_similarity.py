"""Exact similarity joins against brute force on small made-up corpora,
including a large group of identical documents."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest


def _sets(seed: int):
    rnd = random.Random(seed)
    vocab = [f"w{i:03d}" for i in range(60)]
    docs = {}
    base = rnd.sample(vocab, 12)
    for i in range(15):  # a group of identical word sets
        docs[f"copy{i:02d}"] = set(base)
    for i in range(10):  # near copies of the group
        s = set(base)
        s.discard(rnd.choice(sorted(s)))
        s.add(rnd.choice(vocab))
        docs[f"near{i:02d}"] = s
    for i in range(20):  # unrelated documents
        docs[f"other{i:02d}"] = set(rnd.sample(vocab, rnd.randint(1, 15)))
    return docs


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_copies_store_less_than_the_corpus(spark, tables_dir):
    from pathlib import Path

    from termweight.plans import jobs
    from termweight.session import checkpoint_root

    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    held = lambda: sum(p.stat().st_size for p in folder.rglob("*") if p.is_file())
    before = held()
    jobs.near_duplicate_components(spark, tables_dir).count()
    assert held() - before < Path(tables_dir, "corpus_lines.parquet").stat().st_size


def test_only_lines_of_near_copies_move(spark):
    from termweight.operators.changes import copy_changes

    corpus = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("c", "z")], "doc_id string, text string")
    groups = spark.createDataFrame([("a", "a"), ("b", "a")], "doc_id string, component string")
    changes = copy_changes(corpus, groups)
    assert changes.collect() == [("b", "a", "y", 0, 1)]
    semi = [line for line in changes._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)
