"""The core jobs agree row for row with their SQL definitions."""

from __future__ import annotations

import pytest

from termweight.plans import jobs
from termweight.plans import sql_definitions as Q
from tests.compare import assert_same_rows

CASES = [
    ("corpus_scan", Q.CORPUS_LINES_SQL, 0.0),
    ("stopword_scan", Q.STOP_LIST_SQL, 0.0),
    ("corpus_union", Q.DOCUMENT_SOURCES_SQL, 0.0),
    ("count_documents", Q.CORPUS_SIZE_SQL, 0.0),
    ("normalize_text", Q.NORMALIZED_LINES_SQL, 0.0),
    ("tokenize", Q.TOKENS_SQL, 0.0),
    ("filter_short_tokens", Q.LONG_TOKENS_SQL, 0.0),
    ("remove_stopwords", Q.KEPT_TOKENS_SQL, 0.0),
    ("word_count", Q.WORD_COUNTS_SQL, 0.0),
    ("words_per_doc", Q.POSTINGS_SQL, 0.0),
    ("doc_freq", Q.DOC_FREQS_SQL, 0.0),
    ("join_doc_freq", Q.POSTINGS_WITH_DOC_FREQ_SQL, 0.0),
    ("score_counted_n", Q.SCORES_SQL, 1.5e-9),
    ("score_real_idf", Q.REAL_IDF_SCORES_SQL, 1.5e-9),
    ("score_supplied_n", Q.SUPPLIED_SCORES_SQL, 1.5e-9),
    ("report_supplied_n", Q.SUPPLIED_REPORT_SQL, 0.0),
    ("sort_scores", Q.TOP_SCORES_SQL, 1.5e-9),
    ("cap_per_score", Q.CAPPED_SCORES_SQL, 0.0),
    ("score_report", Q.REPORT_SQL, 0.0),
    ("report_counted_n", Q.REPORT_SQL, 0.0),
    ("stage_write_postings", Q.POSTINGS_LINES_SQL, 0.0),
    ("stage_write_report", Q.REPORT_LINES_SQL, 0.0),
    ("wordcount_two_inputs", Q.WORD_COUNTS_SQL, 0.0),
    ("top_terms_per_document", Q.TOP_TERMS_PER_DOCUMENT_SQL, 0.0),
    ("top_documents_per_term", Q.TOP_DOCUMENTS_PER_TERM_SQL, 0.0),
]


@pytest.mark.parametrize("name,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, tables_dir, name, sql, tol):
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, duck, sql, tol)
