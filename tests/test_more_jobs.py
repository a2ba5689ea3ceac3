"""Profiles, audits, saved-stage jobs, topics and similarity agree with their
SQL definitions; approximations stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from termweight.plans import jobs
from termweight.plans import sql_definitions as Q
from tests.compare import assert_same_rows, duck_rows

CASES = [
    ("vocabulary_summary", Q.VOCABULARY_SUMMARY_SQL, 0.0),
    ("document_profiles", Q.DOCUMENT_PROFILES_SQL, 1.5e-9),
    ("doc_freq_histogram", Q.DOC_FREQ_HISTOGRAM_SQL, 0.0),
    ("hapax_words", Q.HAPAX_WORDS_SQL, 0.0),
    ("zero_idf_words", Q.ZERO_IDF_WORDS_SQL, 0.0),
    ("stopword_list_audit", Q.STOPWORD_LIST_AUDIT_SQL, 0.0),
    ("duplicate_line_report", Q.DUPLICATE_LINE_REPORT_SQL, 0.0),
    ("late_line_report", Q.LATE_LINE_REPORT_SQL, 1e-9),
    ("corpus_file_audit", Q.CORPUS_FILE_AUDIT_SQL, 0.0),
    ("saved_stage_validation", Q.SAVED_STAGE_VALIDATION_SQL, 0.0),
    ("stage_read_counts", Q.SAVED_COUNTS_SQL, 0.0),
    ("stage_read_postings", Q.SAVED_POSTINGS_SQL, 0.0),
    ("stage_read_doc_freqs", Q.SAVED_DOC_FREQS_SQL, 0.0),
    ("stage_read_scores", Q.SAVED_SCORES_SQL, 0.0),
    ("resume_from_saved_counts", Q.RESUMED_FROM_COUNTS_SQL, 0.0),
    ("resume_from_saved_postings", Q.RESUMED_FROM_POSTINGS_SQL, 1.5e-9),
    ("resume_from_saved_scores", Q.RESUMED_FROM_SCORES_SQL, 0.0),
    ("topic_keywords", Q.TOPIC_KEYWORDS_SQL, 1.5e-9),
    ("similar_document_pairs", Q.SIMILAR_DOCUMENT_PAIRS_SQL, 1e-9),
    ("near_duplicate_documents", Q.NEAR_DUPLICATE_DOCUMENTS_SQL, 1e-9),
]


@pytest.mark.parametrize("name,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, tables_dir, name, sql, tol):
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), duck, sql, tol)


def _exact(duck, sql):
    rows, _ = duck_rows(duck, sql)
    return rows


def test_approx_vocabulary_size_within_two_percent(spark, duck, tables_dir):
    est = jobs.approx_vocabulary_size(spark, tables_dir).first()["distinct_words_est"]
    exact = _exact(duck, "WITH " + Q.POSTINGS_CTE + " SELECT count(*) AS n FROM doc_freqs")[0]["n"]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_doc_freq_never_under_and_mostly_tight(spark, duck, tables_dir):
    est = {r["word"]: r["doc_freq_est"] for r in jobs.approx_doc_freq(spark, tables_dir).collect()}
    exact = {r["word"]: r["doc_freq"] for r in _exact(duck, Q.DOC_FREQS_SQL)}
    assert est.keys() == exact.keys()
    postings = sum(exact.values())
    slack = math.ceil(0.001 * postings)
    assert all(est[w] >= exact[w] for w in exact)
    tight = sum(1 for w in exact if est[w] <= exact[w] + slack)
    assert tight >= 0.99 * len(exact)


def test_approx_heavy_terms_bounds(spark, duck, tables_dir):
    got = {r["word"]: r["tokens_est"] for r in jobs.approx_heavy_terms(spark, tables_dir).collect()}
    totals = {
        r["word"]: r["c"]
        for r in _exact(duck, "WITH " + Q.POSTINGS_CTE + " SELECT word, sum(word_count) AS c FROM counts GROUP BY word")
    }
    total = sum(totals.values())
    heavy = {w for w, c in totals.items() if c >= 0.005 * total}
    assert heavy <= got.keys()
    assert all(totals[w] >= 0.8 * 0.005 * total for w in got)
    assert all(abs(got[w] - totals[w]) <= 0.001 * total for w in got)


def test_approx_doc_length_quantiles_rank_error(spark, duck, tables_dir):
    lengths = sorted(r["doc_length"] for r in _exact(duck, "WITH " + Q.POSTINGS_CTE + " SELECT DISTINCT doc_id, doc_length FROM postings"))
    n = len(lengths)
    rows = jobs.approx_doc_length_quantiles(spark, tables_dir).collect()
    assert sorted(r["q"] for r in rows) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in rows:
        v = r["doc_length_est"]
        assert v in lengths
        below = sum(1 for x in lengths if x < v) / n
        at_most = sum(1 for x in lengths if x <= v) / n
        assert below - 0.01 <= r["q"] <= at_most + 0.01


def test_score_vectors_are_unit_length(spark, tables_dir):
    for row in jobs.score_vectors_l2(spark, tables_dir).collect():
        words = [t["word"] for t in row["terms"]]
        assert words == sorted(words, key=lambda w: w.encode("utf-8"))
        assert abs(sum(t["weight"] ** 2 for t in row["terms"]) - 1.0) < 1e-9
        assert all(t["weight"] != 0 for t in row["terms"])


def test_near_duplicate_components_from_exact_pairs(spark, duck, tables_dir):
    pairs = [(r["doc_a"], r["doc_b"]) for r in _exact(duck, Q.NEAR_DUPLICATE_DOCUMENTS_SQL)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for node in parent:
        expected.setdefault(find(node), []).append(node)
    want = {
        d: (min(members, key=lambda s: s.encode()), len(members))
        for members in expected.values()
        for d in members
    }
    got = {r["doc_id"]: (r["component"], r["size"]) for r in jobs.near_duplicate_components(spark, tables_dir).collect()}
    assert got == want


def test_topic_classifier_accuracy_on_later_labels(spark):
    # The smaller table sets hold too few labels before June for every topic
    # that is labelled later, so the quality bar is checked on sf0.1.
    import os

    from tests.conftest import data_root, duck_for

    folder = os.path.join(data_root(), "sf0.1")
    duck = duck_for(folder)
    predicted = {r["doc_id"]: r["topic"] for r in jobs.topic_classifier(spark, folder).collect()}
    later = _exact(
        duck,
        "SELECT doc_name, lower(trim(topic)) AS topic FROM doc_topics WHERE labeled_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'",
    )
    scored = [(predicted[r["doc_name"]], r["topic"]) for r in later if r["doc_name"] in predicted]
    assert scored, "no held-out labelled documents"
    accuracy = sum(1 for p, t in scored if p == t) / len(scored)
    assert accuracy >= 0.85, accuracy
