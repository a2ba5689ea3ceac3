"""The jobs agree with their SQL definitions on the odd tables, which carry
nulls where the data allows them, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from termweight.plans import jobs
from termweight.plans import sql_definitions as Q
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    ("corpus_scan", Q.CORPUS_LINES_SQL, 0.0),
    ("stopword_scan", Q.STOP_LIST_SQL, 0.0),
    ("corpus_union", Q.DOCUMENT_SOURCES_SQL, 0.0),
    ("count_documents", Q.CORPUS_SIZE_SQL, 0.0),
    ("remove_stopwords", Q.KEPT_TOKENS_SQL, 0.0),
    ("words_per_doc", Q.POSTINGS_SQL, 0.0),
    ("score_counted_n", Q.SCORES_SQL, 1.5e-9),
    ("score_report", Q.REPORT_SQL, 0.0),
    ("vocabulary_summary", Q.VOCABULARY_SUMMARY_SQL, 0.0),
    ("document_profiles", Q.DOCUMENT_PROFILES_SQL, 1.5e-9),
    ("stopword_list_audit", Q.STOPWORD_LIST_AUDIT_SQL, 0.0),
    ("duplicate_line_report", Q.DUPLICATE_LINE_REPORT_SQL, 0.0),
    ("late_line_report", Q.LATE_LINE_REPORT_SQL, 1e-9),
    ("corpus_file_audit", Q.CORPUS_FILE_AUDIT_SQL, 0.0),
    ("saved_stage_validation", Q.SAVED_STAGE_VALIDATION_SQL, 0.0),
    ("stage_read_counts", Q.SAVED_COUNTS_SQL, 0.0),
    ("stage_read_scores", Q.SAVED_SCORES_SQL, 0.0),
    ("resume_from_saved_counts", Q.RESUMED_FROM_COUNTS_SQL, 0.0),
    ("resume_from_saved_postings", Q.RESUMED_FROM_POSTINGS_SQL, 1.5e-9),
    ("resume_from_saved_scores", Q.RESUMED_FROM_SCORES_SQL, 0.0),
    ("topic_keywords", Q.TOPIC_KEYWORDS_SQL, 1.5e-9),
]


@pytest.fixture(scope="module")
def odd_duck(odd_tables_dir):
    return duck_for(odd_tables_dir)


@pytest.mark.parametrize("name,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_duck, odd_tables_dir, name, sql, tol):
    assert_same_rows(getattr(jobs, name)(spark, odd_tables_dir), odd_duck, sql, tol)
