"""The scoring pipeline and the two-input word count.

The pipeline writes every stage as a headerless TSV folder and reads the
next stage from the folder it just wrote; all but the report are compressed. That cuts the lineage at each
stage, so a lost executor never forces the corpus to be tokenized again,
and each saved stage can restart a stopped run.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.operators.corpus import corpus_union
from termweight.operators.counts import doc_freq, word_count, words_per_doc
from termweight.operators.ranking import cap_per_score, score_report
from termweight.operators.scoring import check_n_docs, tfidf_join, tfidf_window
from termweight.operators.tokens import kept_tokens
from termweight.sources.stages import read_stage, write_stage
from termweight.sources.tables import count_documents


@dataclass
class PipelineResult:
    """Where each stage was written, the corpus size used, and the report."""

    n_docs: int
    counts_path: str
    postings_path: str
    doc_freqs_path: str | None
    scores_path: str
    report_path: str
    report: DataFrame


def tfidf_pipeline(
    corpus: DataFrame,
    stopwords: DataFrame,
    out_dir: str,
    *,
    n_docs: int | None = None,
    files: DataFrame | None = None,
    supplied: bool | None = None,
    idf: str = "integer",
    cap: int = 20,
    strategy: str = "join",
    min_length: int = 4,
) -> PipelineResult:
    """From raw lines and the stop list to the ranked report.

    With ``n_docs=None`` the corpus size is counted from the file listing
    ``files``; otherwise the supplied size is used, the document frequencies
    are stored as their own stage and joined to the postings, and a size below
    the largest frequency is rejected. ``strategy`` picks how a counted-size
    run gets its frequencies: "join" (skew-safe) or "window". A size that was
    counted elsewhere (for example from a folder listing) is passed with
    ``supplied=False`` so that it does not select the stored-frequency path.
    Stages: counts, postings, [doc_freqs,] scores, report under ``out_dir``.
    """
    spark = corpus.sparkSession
    if supplied is None:
        supplied = n_docs is not None
    if n_docs is not None:
        n = check_n_docs(n_docs)
    else:
        if files is None:
            raise ValueError("a file listing is needed to count the corpus size")
        n = count_documents(files)

    counts_path = write_stage(word_count(kept_tokens(corpus, stopwords, min_length)), os.path.join(out_dir, "counts"), compression="gzip")
    counts = read_stage(spark, counts_path, "counts")
    postings_path = write_stage(words_per_doc(counts), os.path.join(out_dir, "postings"), compression="gzip")
    postings = read_stage(spark, postings_path, "postings")

    doc_freqs_path = None
    if supplied:
        doc_freqs_path = write_stage(doc_freq(postings), os.path.join(out_dir, "doc_freqs"), compression="gzip")
        freqs = read_stage(spark, doc_freqs_path, "doc_freqs")
        largest = freqs.agg(F.max("doc_freq")).first()[0] or 0
        if n < largest:
            raise ValueError(f"supplied corpus size {n} is below the largest document frequency {largest}")
        scores = tfidf_join(postings, n, freqs, idf)
    elif strategy == "window":
        scores = tfidf_window(postings, n, idf)
    elif strategy == "join":
        scores = tfidf_join(postings, n, idf=idf)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")

    scores_path = write_stage(scores, os.path.join(out_dir, "scores"), compression="gzip")
    scores = read_stage(spark, scores_path, "scores")
    report = score_report(cap_per_score(scores, cap))
    report_path = write_stage(report, os.path.join(out_dir, "report"), ["score_text", "word", "doc_id"])
    return PipelineResult(n, counts_path, postings_path, doc_freqs_path, scores_path, report_path, report)


def wordcount_pipeline(
    first: DataFrame, second: DataFrame, stopwords: DataFrame, out_path: str, min_length: int = 4
) -> DataFrame:
    """Cleaned per-document word counts over two corpora, where a file name
    present in both is one document. Writes the counts folder at
    ``out_path`` (replacing earlier contents) and returns the counts."""
    counts = word_count(kept_tokens(corpus_union(first, second), stopwords, min_length))
    write_stage(counts, out_path)
    return read_stage(first.sparkSession, out_path, "counts")


def tfidf_pipeline_from_dirs(
    spark,
    input_dirs: list[str],
    stopword_path: str,
    out_dir: str,
    *,
    n_docs: int | None = None,
    **options,
) -> PipelineResult:
    """The scoring pipeline over folders of text files. Without ``n_docs``
    the corpus size is the number of readable files, empty ones included."""
    from termweight.sources.files import count_documents_dir, read_corpus_dir, read_stopword_file

    stopwords = read_stopword_file(spark, stopword_path)
    corpus = None
    for path in input_dirs:
        part = read_corpus_dir(spark, path)
        corpus = part if corpus is None else corpus_union(corpus, part)
    if n_docs is None:
        return tfidf_pipeline(
            corpus, stopwords, out_dir, n_docs=count_documents_dir(spark, *input_dirs), supplied=False, **options
        )
    return tfidf_pipeline(corpus, stopwords, out_dir, n_docs=n_docs, **options)
