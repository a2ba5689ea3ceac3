"""Filter audits and SimHash components against plain versions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
from xxhash import xxh64_intdigest

from termweight.llm import filter_audit, simhash

SCHEMA = "doc_id bigint, text string, source string, part string, n int, component string"


def _fails(text: str) -> list[bool]:
    words = text.split()
    return [
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        any(c in "#$%&*|" for c in text),
    ]


def test_filters_in_every_order(spark):
    draw = random.Random(2)
    words = lambda n, kinds: " ".join(f"w{draw.randrange(kinds)}" for _ in range(n))
    pool = [words(draw.choice([3, 250]), draw.choice([20, 5000])) + draw.choice(["", " #", " ABCDEFGHIJ" * 3]) for _ in range(12)] + [None, ""]
    docs = [(i, draw.choice(pool), draw.choice(["a", "b", None, ""]), "x", 1, None) for i in range(120)] + [(None, pool[0], "b", "x", 1, None)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 120, 2)]
    counts = filter_audit.failure_counts(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    found = {(r["part"], r["filter_order"], r["step"]): r.asDict() for r in filter_audit.filter_interactions(counts).collect()}
    assert len(found) == 3 * 600

    place = lambda i: (i is None, i or 0)
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    failed = {}
    for i, text, *_ in docs:
        copy = any((t or "") == (text or "") and place(j) < place(i) for j, t, *_ in docs)
        failed[i] = {f for f, bad in zip("ABCDE", [*_fails(text or ""), copy]) if bad}
    for part in ("a", "b", ""):
        own, total = [i for i, _, source, *_ in docs if (source or "") == part], Counter()
        for order in permutations("ABCDE"):
            left = list(own)
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                row = found[part, "".join(order), step]
                total[name] += len(gone)
                assert (row["kept"], row["removed"]) == (len(left), len(gone))
                assert row["redundant"] == sum(name in failed[i] for i in own) - len(gone)
                assert row["unique_fails"] == sum(failed[i] == {name} for i in own)
                assert (row["good_lost"], row["toxic_lost"]) == tuple(sum(marks.get(i, (0, 0))[k] for i in gone) for k in (0, 1))
        assert all(row["shapley"] == total[row["filter_order"][row["step"] - 1]] for (p, *_), row in found.items() if p == part)


def test_no_documents_no_audit(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.filter_interactions(filter_audit.failure_counts(docs, labels)).count() == 0


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    triples = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(1, len(words))))]
    found = [xxh64_intdigest(t, 42) for t in triples]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))


def test_simhash_components(spark):
    draw = random.Random(6)
    texts: list[str | None] = [None, "", " \n", "one", "one two", "One TWO three", "one two three"]
    for _ in range(6):
        base = [f"w{draw.randrange(900)}" for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(25):
            base[draw.randrange(400)] = "changed"
            texts.append(" ".join(base))
    rows = [(i, t, "s", "x", 1, "c") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, texts[-1], None, None, None, None), rows[3]], SCHEMA)
    found = simhash.near_copy_report(docs).collect()
    own = {i: _fingerprint(t) for i, t in enumerate(texts)}
    assert len(found) == len(rows) + 2 and all(r["fingerprint"] == f"{own[r['doc_id']]:016x}" for r in found if r["doc_id"] is not None)
    component = {i: i for i in own}
    for _ in own:
        for i in own:
            component[i] = min(component[j] for j in own if (own[i] ^ own[j]).bit_count() <= 2)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == component
    assert 10 < len(set(component.values())) < len(own) - 20
    assert simhash.near_copy_report(docs.limit(0)).count() == 0


def test_reference_table_loses_no_pair():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**64, 40, np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (3, 400), np.uint64)
    bits = np.unique(np.r_[base, base[draw.integers(0, 40, 400)] ^ flips[0] ^ flips[1], base[draw.integers(0, 40, 400)] ^ flips[2]])
    found = {frozenset((int(i), int(j))) for i, near in simhash.near_pairs(bits) for j in near}
    assert found == {frozenset((i, j)) for i in range(len(bits)) for j in range(i) if np.bitwise_count(bits[i] ^ bits[j]) <= 2}
