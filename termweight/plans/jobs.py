"""Job entry points over a folder of delivered tables.

Each function takes a SparkSession and the folder holding the parquet tables
(``corpus_files``, ``corpus_lines``, ``stopword_lines``, ``saved_stages``,
``doc_topics``) and returns the job's result as a DataFrame. Jobs that save
stages write them to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweight.operators import audits as A
from termweight.operators import bursts as B
from termweight.operators import changes as CH
from termweight.operators import clusters as CL
from termweight.operators import counts as C
from termweight.operators import languages as LA
from termweight.operators import passages as PA
from termweight.operators import phrases as PH
from termweight.operators import profiles as P
from termweight.operators import ranking as R
from termweight.operators import related as RE
from termweight.operators import scoring as S
from termweight.operators import search as SE
from termweight.operators import sections as SC
from termweight.operators import shared as SH
from termweight.operators import sketches as SK
from termweight.operators import summaries as SU
from termweight.operators import tokens as T
from termweight.operators import topics as TP
from termweight.operators import vectors as V
from termweight.operators.corpus import document_sources
from termweight.plans import resume as RS
from termweight.plans import upsert as UP
from termweight.plans.pipelines import tfidf_pipeline, wordcount_pipeline
from termweight.session import stored, work_dir
from termweight.sources import stages as ST
from termweight.sources import tables as TB


# Inputs -------------------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.read_table(spark, tables_dir, "corpus_lines")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.read_table(spark, tables_dir, "corpus_files")


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.corpus_scan(_lines(spark, tables_dir))


def _stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.stopword_scan(TB.read_stopword_table(spark, tables_dir))


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.kept_tokens(_corpus(spark, tables_dir), _stopwords(spark, tables_dir))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.word_count(_kept(spark, tables_dir))


def _saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts, computed once and stored in the shared folder, for jobs that
    read them more than once: later steps scan the stored rows instead of
    tokenizing the corpus again."""
    return stored(_counts(spark, tables_dir), "counts")


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.words_per_doc(_saved_counts(spark, tables_dir))


def _n_docs(spark: SparkSession, tables_dir: str) -> int:
    return TB.count_documents(_files(spark, tables_dir))


def _scores(spark: SparkSession, tables_dir: str, idf: str = "integer", postings: DataFrame | None = None) -> DataFrame:
    source = postings if postings is not None else _postings(spark, tables_dir)
    return S.tfidf_join(source, _n_docs(spark, tables_dir), idf=idf)


def _counts_of(postings: DataFrame) -> DataFrame:
    return postings.select("word", "doc_id", "word_count")


def _saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.read_table(spark, tables_dir, "saved_stages")


# Sources ------------------------------------------------------------------


def corpus_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines of readable files, once per line id, named by file."""
    return _corpus(spark, tables_dir)


def stopword_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop list as a set of verbatim entries."""
    return _stopwords(spark, tables_dir)


def corpus_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines from each input folder and in total."""
    return document_sources(_corpus(spark, tables_dir))


def count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N from the file listing, as a one-row table."""
    return TB.count_documents_frame(_files(spark, tables_dir))


# Cleaning -----------------------------------------------------------------


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each corpus line cleaned and lower-cased."""
    return T.normalize_text(_corpus(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences of the normalized lines."""
    return T.tokenize(T.normalize_text(_corpus(spark, tables_dir)))


def filter_short_tokens(spark: SparkSession, tables_dir: str, min_length: int = 4) -> DataFrame:
    """Tokens of at least ``min_length`` UTF-16 code units."""
    return T.filter_short_tokens(T.tokenize(T.normalize_text(_corpus(spark, tables_dir))), min_length)


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept tokens."""
    return _kept(spark, tables_dir)


# Counting -----------------------------------------------------------------


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each kept word in each document."""
    return _counts(spark, tables_dir)


def words_per_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings: word counts with document lengths."""
    return _postings(spark, tables_dir)


def doc_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per kept word, also written as a headerless TSV folder."""
    path = ST.write_stage(C.doc_freq(_counts(spark, tables_dir)), work_dir(spark, "doc_freqs"))
    return ST.read_stage(spark, path, "doc_freqs")


def join_doc_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings with their word's document frequency."""
    postings = _postings(spark, tables_dir)
    return C.join_doc_freq(postings, C.doc_freq(postings))


# Scoring ------------------------------------------------------------------


def score_counted_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with N counted from the listing, written with nine decimals."""
    path = ST.write_stage(_scores(spark, tables_dir), work_dir(spark, "scores"), compression="gzip")
    return ST.read_stage(spark, path, "scores")


def corpus_line_documents(spark: SparkSession, tables_dir: str) -> int:
    """A caller's corpus size taken from the delivered lines alone: the
    number of documents with at least one line. It never lies below a
    document frequency."""
    return int(_corpus(spark, tables_dir).agg(F.count_distinct("doc_id")).first()[0])


def score_supplied_n(spark: SparkSession, tables_dir: str, n_docs: int | None = None) -> DataFrame:
    """Scores with a supplied corpus size, through stored document
    frequencies. Without ``n_docs`` the size is counted from the delivered
    lines (the listing is not read)."""
    n = S.check_n_docs(n_docs if n_docs is not None else corpus_line_documents(spark, tables_dir))
    out = work_dir(spark, "supplied")
    postings = _postings(spark, tables_dir)
    freqs_path = ST.write_stage(C.doc_freq(postings), os.path.join(out, "doc_freqs"))
    freqs = ST.read_stage(spark, freqs_path, "doc_freqs")
    largest = freqs.agg(F.max("doc_freq")).first()[0] or 0
    if n < largest:
        raise ValueError(f"supplied corpus size {n} is below the largest document frequency {largest}")
    scores = S.tfidf_join(postings, n, freqs)
    path = ST.write_stage(scores, os.path.join(out, "scores"))
    return ST.read_stage(spark, path, "scores")


def score_real_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with N / doc_freq taken as a real number."""
    return _scores(spark, tables_dir, idf="real")


# Ranking ------------------------------------------------------------------


def sort_scores(spark: SparkSession, tables_dir: str, limit: int | None = 20) -> DataFrame:
    """The overall top ``limit`` scores, ranked."""
    return R.sort_scores(_scores(spark, tables_dir), limit)


def cap_per_score(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """At most ``k`` pairs per distinct score."""
    return R.cap_per_score(_scores(spark, tables_dir), k)


def score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked report of capped scores."""
    return R.score_report(R.cap_per_score(_scores(spark, tables_dir)))


def top_terms_per_document(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each document's ``k`` best words."""
    return R.top_terms_per_document(_scores(spark, tables_dir), k)


def top_documents_per_term(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each word's ``k`` best documents."""
    return R.top_documents_per_term(_scores(spark, tables_dir), k)


# Whole jobs ---------------------------------------------------------------


def report_counted_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole scoring job with N counted from the listing; every stage is
    saved under a fresh folder."""
    result = tfidf_pipeline(
        _corpus(spark, tables_dir),
        _stopwords(spark, tables_dir),
        work_dir(spark, "report-counted"),
        files=_files(spark, tables_dir),
    )
    return result.report


def report_supplied_n(spark: SparkSession, tables_dir: str, n_docs: int | None = None) -> DataFrame:
    """The whole scoring job with a supplied corpus size (by default the
    number of documents with delivered lines)."""
    n = n_docs if n_docs is not None else corpus_line_documents(spark, tables_dir)
    result = tfidf_pipeline(
        _corpus(spark, tables_dir),
        _stopwords(spark, tables_dir),
        work_dir(spark, "report-supplied"),
        n_docs=n,
    )
    return result.report


def wordcount_two_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the two input folders, written as a counts folder."""
    corpus = _corpus(spark, tables_dir)
    first = corpus.where(F.col("input_dir") == "corpus_a")
    second = corpus.where(F.col("input_dir") == "corpus_b")
    return wordcount_pipeline(first, second, _stopwords(spark, tables_dir), work_dir(spark, "wordcount"))


# Stage files --------------------------------------------------------------


def stage_write_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings written as TSV lines; returns the written lines."""
    path = ST.write_stage(_postings(spark, tables_dir), work_dir(spark, "postings"))
    return spark.read.text(path).withColumnRenamed("value", "line")


def stage_write_doc_freqs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document frequencies written as TSV lines; returns the written lines."""
    path = ST.write_stage(doc_freq(spark, tables_dir), work_dir(spark, "doc-freqs"), ["word", "doc_freq"])
    return spark.read.text(path).withColumnRenamed("value", "line")


def stage_write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked report written as TSV lines in rank order; returns rank
    and line."""
    report = R.score_report(R.cap_per_score(_scores(spark, tables_dir)))
    lines = report.select("rank", ST.stage_lines(report, ["score_text", "word", "doc_id"]).alias("line"))
    path = work_dir(spark, "report")
    lines.select("line").write.mode("overwrite").text(path)
    return lines


def _stage_read(spark: SparkSession, tables_dir: str, stage: str) -> DataFrame:
    """Valid rows; malformed lines go to a quarantine folder with a reason."""
    rows, malformed = ST.parse_saved_stage(_saved(spark, tables_dir), stage)
    malformed.write.parquet(work_dir(spark, f"quarantine-{stage}"))
    return rows


def stage_read_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid saved counts lines, typed."""
    return _stage_read(spark, tables_dir, "counts")


def stage_read_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid saved postings lines, typed."""
    return _stage_read(spark, tables_dir, "postings")


def stage_read_doc_freqs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid saved document-frequency lines, typed."""
    return _stage_read(spark, tables_dir, "doc_freqs")


def stage_read_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid saved score lines, typed."""
    return _stage_read(spark, tables_dir, "scores")


# Profiles and audits ------------------------------------------------------


def vocabulary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the scored corpus."""
    postings = _postings(spark, tables_dir)
    n = _n_docs(spark, tables_dir)
    freqs = C.doc_freq(postings)
    scores = S.tfidf_join(postings, n, freqs)
    return P.vocabulary_summary(n, _counts_of(postings), freqs, scores)


def document_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counted document: lines, raw and kept tokens, words, best score."""
    postings = _postings(spark, tables_dir)
    return P.document_profiles(
        A.readable_documents(_files(spark, tables_dir)),
        _corpus(spark, tables_dir),
        _counts_of(postings),
        _scores(spark, tables_dir, postings=postings),
    )


def doc_freq_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and postings per document-frequency value."""
    return P.doc_freq_histogram(C.doc_freq(_counts(spark, tables_dir)))


def hapax_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that occur exactly once in the corpus."""
    return P.hapax_words(_counts(spark, tables_dir))


def zero_idf_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words in more than half of the documents (integer idf of zero)."""
    return P.zero_idf_words(C.doc_freq(_counts(spark, tables_dir)), _n_docs(spark, tables_dir))


def stopword_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-word entries that can never remove a token, and why."""
    return A.stopword_list_audit(TB.read_stopword_table(spark, tables_dir))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once."""
    return A.duplicate_line_report(_lines(spark, tables_dir))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of file modification: lines and late lines."""
    return A.late_line_report(_lines(spark, tables_dir))


def corpus_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file: read or not, counted or not, lines delivered."""
    return A.corpus_file_audit(_files(spark, tables_dir), _lines(spark, tables_dir))


def saved_stage_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved stage of earlier runs: finished, files, lines, valid and
    repeated lines. The malformed lines of every stage are written to a
    quarantine folder (parquet: row_id, run_id, stage, line, reason)."""
    saved = _saved(spark, tables_dir)
    out = work_dir(spark, "quarantine")
    for stage in ("conf", "counts", "postings", "doc_freqs", "scores"):
        _, bad = ST.parse_saved_stage(saved, stage)
        bad.withColumn("stage", F.lit(stage)).write.mode("overwrite").parquet(os.path.join(out, stage))
    return A.saved_stage_validation(saved)


# Restarts -----------------------------------------------------------------


def resume_from_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of runs restarted from their saved counts."""
    return RS.resume_from_counts(_saved(spark, tables_dir), work_dir(spark, "resume-counts")).rows


def resume_from_saved_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of runs restarted from their saved postings."""
    return RS.resume_from_postings(_saved(spark, tables_dir), work_dir(spark, "resume-postings")).rows


def resume_from_saved_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of runs restarted from their saved scores."""
    return RS.resume_from_scores(_saved(spark, tables_dir), work_dir(spark, "resume-scores")).rows


# Vectors, similarity and topics -------------------------------------------


def score_vectors_l2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length score vectors of the documents."""
    return V.score_vectors_l2(_scores(spark, tables_dir))


def similar_document_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Document pairs whose score vectors have a cosine of at least
    ``threshold``."""
    return V.cosine_pairs(V.unit_weights(_scores(spark, tables_dir)), threshold)


def near_duplicate_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Document pairs whose kept word sets have a Jaccard index of at least
    ``threshold``."""
    pairs = V.near_copy_pairs(_kept(spark, tables_dir), threshold)
    return pairs.select("doc_a", "doc_b", F.col("jaccard").alias("jaccard_est"))


def near_duplicate_components(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Clusters of near copies: components of the Jaccard >= threshold graph."""
    return V.near_copy_components(_kept(spark, tables_dir), threshold)


def topic_keywords(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Each labelled topic's best words."""
    labels = TP.document_labels(TB.read_table(spark, tables_dir, "doc_topics"))
    return TP.topic_keywords(_saved_counts(spark, tables_dir), labels, k)


TRAIN_BEFORE = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def topic_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic of every document with a kept token, learned from the labels
    given before June 2026."""
    counts = _saved_counts(spark, tables_dir)
    return TP.topic_classifier(counts, TB.read_table(spark, tables_dir, "doc_topics"), TRAIN_BEFORE)


# Phrases and search -------------------------------------------------------


def key_phrases(spark: SparkSession, tables_dir: str, min_count: int = 5, min_strength: float = 10.83) -> DataFrame:
    """Two-word phrases of the corpus lines, with their strength."""
    pairs = PH.word_pairs(_corpus(spark, tables_dir), _stopwords(spark, tables_dir))
    return PH.key_phrases(pairs, min_count, min_strength)


def related_words(spark: SparkSession, tables_dir: str, k: int = 10, min_count: int = 50) -> DataFrame:
    """For each common word of the corpus lines, the ``k`` words used most alike."""
    corpus = _corpus(spark, tables_dir)
    return RE.related_words(corpus, T.kept_tokens(corpus, _stopwords(spark, tables_dir)), k, min_count)


def search_documents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best rows of ``documents`` for the text of each ``benchmark`` item."""
    stopwords = _stopwords(spark, tables_dir)
    docs = TB.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    n_docs = docs.count()
    queries = T.kept_tokens(TB.read_table(spark, tables_dir, "benchmark").select("item_id", "text"), stopwords)
    if not n_docs:
        return queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0.0).alias("relevance")).limit(0)
    postings = C.words_per_doc(stored(C.word_count(T.kept_tokens(docs, stopwords)), "counts"))
    return SE.search(postings, n_docs, queries, k)


def passage_search(spark: SparkSession, tables_dir: str, k: int = 10, width: int = 30) -> DataFrame:
    """The ``k`` rows of ``documents`` that hold the words of each ``benchmark``
    text closest together, with the passage of at most ``width`` tokens."""
    queries = T.kept_tokens(TB.read_table(spark, tables_dir, "benchmark").select("item_id", "text"), _stopwords(spark, tables_dir))
    return PA.passage_search(TB.read_table(spark, tables_dir, "documents"), queries, k, width)


def shared_passages(spark: SparkSession, tables_dir: str, width: int = 50) -> DataFrame:
    """Passages of at least ``width`` tokens that several rows of ``documents`` have in common."""
    return SH.shared_passages(TB.read_table(spark, tables_dir, "documents"), width)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every row of ``documents``, guessed from its text by a
    model of four fifths of the rows; the others show how well it does."""
    docs = TB.read_table(spark, tables_dir, "documents")
    return LA.guess_languages(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)


def document_summaries(spark: SparkSession, tables_dir: str, k: int = 3, min_tokens: int = 5) -> DataFrame:
    """Each document's ``k`` most telling lines."""
    corpus = TB.corpus_scan(_lines(spark, tables_dir), extra_cols=("line_id",))
    return SU.document_summaries(corpus, _stopwords(spark, tables_dir), _scores(spark, tables_dir), k, min_tokens)


def word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a word is suddenly common, by the days of the files."""
    corpus = TB.corpus_scan(_lines(spark, tables_dir), ("file_modified_at",))
    corpus = corpus.select("doc_id", A.utc_date(F.col("file_modified_at")).alias("day"), "text")
    days = corpus.groupBy("day").agg(F.count_distinct("doc_id").alias("d"))
    kept = T.kept_tokens(corpus, _stopwords(spark, tables_dir)).select("word", "day", "doc_id").distinct()
    return B.word_bursts(kept.groupBy("word", "day").agg(F.count(F.lit(1)).alias("r")), days)


def subject_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections of every document, cut where its subject changes."""
    docs = TB.read_table(spark, tables_dir, "documents")
    return SC.subject_sections(docs, _stopwords(spark, tables_dir))


def copy_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines in which near copies differ from the first document of their group."""
    groups = near_duplicate_components(spark, tables_dir).select("doc_id", "component")
    return CH.copy_changes(_corpus(spark, tables_dir), groups)


def document_clusters(spark: SparkSession, tables_dir: str, k: int = 16) -> DataFrame:
    """All documents in ``k`` groups by subject, found without labels."""
    return CL.document_clusters(V.unit_weights(_scores(spark, tables_dir)), k)


# Approximate statistics ---------------------------------------------------


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct kept words."""
    return SK.approx_vocabulary_size(_kept(spark, tables_dir))


def approx_doc_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-min estimates of document frequencies."""
    return SK.approx_doc_freq(_saved_counts(spark, tables_dir))


def approx_heavy_terms(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Words making up at least ``share`` of all kept tokens."""
    return SK.approx_heavy_terms(_saved_counts(spark, tables_dir), share)


def approx_doc_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of document length in kept tokens."""
    return SK.approx_doc_length_quantiles(_postings(spark, tables_dir))


# Incremental postings -----------------------------------------------------


def upsert_postings_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings kept current by daily merges, built from scratch in a fresh
    table folder over every arrival day of the lines."""
    return UP.upsert_postings_by_document(
        _lines(spark, tables_dir), _stopwords(spark, tables_dir), work_dir(spark, "postings-table")
    )
