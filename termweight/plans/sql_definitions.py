"""DuckDB statements that define what the core jobs return.

Each constant is one query over the delivered tables, registered as views
under their own names (corpus_files, corpus_lines, stopword_lines,
saved_stages). The tests run them next to the Spark jobs and compare rows.
They restate the rules independently of the Spark code: the same cleaning,
counting, scoring, rounding and ranking, in plain SQL.
"""

# Readable files: not in a subfolder, not hidden or a marker.
_READABLE = "NOT contains(rel_path, '/') AND NOT starts_with(rel_path, '_') AND NOT starts_with(rel_path, '.')"

# Delivered lines of readable files, once per line id, first-line BOM removed.
CORPUS_CTE = f"""
corpus AS (
  SELECT input_dir, rel_path AS doc_id, line_no,
         CASE WHEN line_no = 0 AND starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS text
  FROM (SELECT DISTINCT line_id, input_dir, rel_path, line_no, text FROM corpus_lines WHERE {_READABLE})
)"""

# The same corpus keeping each line's file time and arrival time.
TIMED_CORPUS_CTE = f"""
corpus AS (
  SELECT input_dir, rel_path AS doc_id, line_no,
         CASE WHEN line_no = 0 AND starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS text,
         file_modified_at, arrived_at
  FROM (SELECT DISTINCT line_id, input_dir, rel_path, line_no, text, file_modified_at, arrived_at
        FROM corpus_lines WHERE {_READABLE})
)"""

# Digits and , ; . : ! ? ( ) deleted, - ' " to spaces, lower-cased. DuckDB's
# lower has no final-sigma rule and maps a dotted capital I to a plain i, so
# a capital sigma that ends a word is mapped to the final form first and a
# dotted capital I to i plus U+0307 COMBINING DOT ABOVE.
_NORMALIZED = r""",
normalized AS (
  SELECT input_dir, doc_id, line_no{extra},
         lower(replace(regexp_replace(translate(text, '-''"0123456789,;.:!?()', '   '),
                                      '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775))) AS norm_text
  FROM corpus
)"""

_TOKENS = r""",
split AS (
  SELECT input_dir, doc_id, line_no{extra},
         regexp_extract_all(norm_text, '[^\x00-\x20](?:[^ \t\n\r\f]*[^\x00-\x20])?') AS toks
  FROM normalized
),
tokens AS (
  SELECT input_dir, doc_id, line_no{extra}, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos,
         unnest(toks) AS word
  FROM split
)"""

_LONG_AND_KEPT = r""",
long_tokens AS (
  SELECT * FROM tokens
  WHERE length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) >= 4
),
kept AS (SELECT * FROM long_tokens WHERE word NOT IN (SELECT entry FROM stopword_lines))"""


def _chain(corpus_cte: str, extra: str) -> str:
    """The cleaning chain from a corpus CTE, threading ``extra`` columns."""
    return corpus_cte + _NORMALIZED.replace("{extra}", extra) + _TOKENS.replace("{extra}", extra) + _LONG_AND_KEPT


NORMALIZED_CTE = CORPUS_CTE + _NORMALIZED.replace("{extra}", "")
TOKENS_CTE = NORMALIZED_CTE + _TOKENS.replace("{extra}", "")
KEPT_CTE = _chain(CORPUS_CTE, "")
LONG_TOKENS_CTE = KEPT_CTE
TIMED_KEPT_CTE = _chain(TIMED_CORPUS_CTE, ", file_modified_at, arrived_at")

POSTINGS_CTE = KEPT_CTE + """,
counts AS (SELECT word, doc_id, count(*) AS word_count FROM kept GROUP BY word, doc_id),
postings AS (
  SELECT word, doc_id, word_count, CAST(sum(word_count) OVER (PARTITION BY doc_id) AS BIGINT) AS doc_length
  FROM counts
),
doc_freqs AS (SELECT word, count(*) AS doc_freq FROM postings GROUP BY word)"""

N_CTE = f"""
n AS (SELECT count(DISTINCT rel_path) AS n_docs FROM corpus_files WHERE {_READABLE})"""

# Scores rounded to nine decimals, with integer or real N / doc_freq.
SCORES_CTE = POSTINGS_CTE + "," + N_CTE + """,
joined AS (SELECT p.*, f.doc_freq FROM postings p JOIN doc_freqs f USING (word)),
scores AS (
  SELECT word, doc_id,
         CAST(printf('%.9f', word_count / doc_length * log10(n_docs // doc_freq)) AS DOUBLE) AS score
  FROM joined, n
),
real_scores AS (
  SELECT word, doc_id,
         CAST(printf('%.9f', word_count / doc_length * log10(n_docs / doc_freq)) AS DOUBLE) AS score
  FROM joined, n
)"""

# The supplied corpus size used by default: documents with delivered lines.
SUPPLIED_SCORES_CTE = POSTINGS_CTE + """,
n AS (SELECT count(DISTINCT doc_id) AS n_docs FROM corpus),
joined AS (SELECT p.*, f.doc_freq FROM postings p JOIN doc_freqs f USING (word)),
scores AS (
  SELECT word, doc_id,
         CAST(printf('%.9f', word_count / doc_length * log10(n_docs // doc_freq)) AS DOUBLE) AS score
  FROM joined, n
)"""

_REPORT_TAIL = """,
capped AS (
  SELECT word, doc_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY score ORDER BY word, doc_id) AS k FROM scores
  ) WHERE k <= 20
),
report AS (
  SELECT row_number() OVER (ORDER BY score DESC, word, doc_id) AS rank,
         rtrim(rtrim(printf('%.6f', score), '0'), '.') AS score_text, word, doc_id
  FROM capped
)"""

SUPPLIED_REPORT_CTE = SUPPLIED_SCORES_CTE + _REPORT_TAIL

REPORT_CTE = SCORES_CTE + """,
capped AS (
  SELECT word, doc_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY score ORDER BY word, doc_id) AS k FROM scores
  ) WHERE k <= 20
),
report AS (
  SELECT row_number() OVER (ORDER BY score DESC, word, doc_id) AS rank,
         rtrim(rtrim(printf('%.6f', score), '0'), '.') AS score_text, word, doc_id
  FROM capped
)"""

CORPUS_LINES_SQL = "WITH " + CORPUS_CTE + " SELECT * FROM corpus"
STOP_LIST_SQL = "SELECT DISTINCT entry AS word FROM stopword_lines"
DOCUMENT_SOURCES_SQL = (
    "WITH "
    + CORPUS_CTE
    + """
SELECT doc_id, bool_or(input_dir = 'corpus_a') AS in_a, bool_or(input_dir = 'corpus_b') AS in_b,
       count(*) AS n_lines
FROM corpus GROUP BY doc_id"""
)
CORPUS_SIZE_SQL = "WITH " + N_CTE + " SELECT n_docs FROM n"
NORMALIZED_LINES_SQL = "WITH " + NORMALIZED_CTE + " SELECT * FROM normalized"
TOKENS_SQL = "WITH " + TOKENS_CTE + " SELECT * FROM tokens"
LONG_TOKENS_SQL = "WITH " + LONG_TOKENS_CTE + " SELECT * FROM long_tokens"
KEPT_TOKENS_SQL = "WITH " + KEPT_CTE + " SELECT * FROM kept"
WORD_COUNTS_SQL = "WITH " + POSTINGS_CTE + " SELECT * FROM counts"
POSTINGS_SQL = "WITH " + POSTINGS_CTE + " SELECT * FROM postings"
DOC_FREQS_SQL = "WITH " + POSTINGS_CTE + " SELECT * FROM doc_freqs"
POSTINGS_WITH_DOC_FREQ_SQL = (
    "WITH " + POSTINGS_CTE + " SELECT p.*, f.doc_freq FROM postings p JOIN doc_freqs f USING (word)"
)
SCORES_SQL = "WITH " + SCORES_CTE + " SELECT * FROM scores"
REAL_IDF_SCORES_SQL = "WITH " + SCORES_CTE + " SELECT * FROM real_scores"
TOP_SCORES_SQL = (
    "WITH "
    + SCORES_CTE
    + """
SELECT row_number() OVER (ORDER BY score DESC, word, doc_id) AS rank, word, doc_id, score
FROM scores ORDER BY score DESC, word, doc_id LIMIT 20"""
)
CAPPED_SCORES_SQL = "WITH " + REPORT_CTE + " SELECT * FROM capped"
REPORT_SQL = "WITH " + REPORT_CTE + " SELECT * FROM report"
SUPPLIED_SCORES_SQL = "WITH " + SUPPLIED_SCORES_CTE + " SELECT * FROM scores"
SUPPLIED_REPORT_SQL = "WITH " + SUPPLIED_REPORT_CTE + " SELECT * FROM report"
REPORT_LINES_SQL = (
    "WITH " + REPORT_CTE + " SELECT rank, score_text || chr(9) || word || chr(9) || doc_id AS line FROM report"
)
POSTINGS_LINES_SQL = (
    "WITH "
    + POSTINGS_CTE
    + """
SELECT word || chr(9) || doc_id || chr(9) || CAST(word_count AS VARCHAR) || chr(9) || CAST(doc_length AS VARCHAR) AS line
FROM postings"""
)
TOP_TERMS_PER_DOCUMENT_SQL = (
    "WITH "
    + SCORES_CTE
    + """
SELECT doc_id, CAST(rank AS INTEGER) AS rank, word, score FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank FROM scores
) WHERE rank <= 10"""
)
TOP_DOCUMENTS_PER_TERM_SQL = (
    "WITH "
    + SCORES_CTE
    + """
SELECT word, CAST(rank AS INTEGER) AS rank, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY score DESC, doc_id) AS rank FROM scores
) WHERE rank <= 5"""
)

# Profiles -------------------------------------------------------------------

VOCABULARY_SUMMARY_SQL = (
    "WITH "
    + SCORES_CTE
    + """,
per_score AS (SELECT score, count(*) AS c FROM scores GROUP BY score)
SELECT (SELECT n_docs FROM n) AS n_docs,
       (SELECT count(DISTINCT doc_id) FROM counts) AS docs_with_tokens,
       (SELECT count(*) FROM kept) AS kept_tokens,
       (SELECT count(*) FROM doc_freqs) AS distinct_words,
       (SELECT count(*) FROM postings) AS postings,
       (SELECT max(doc_freq) FROM doc_freqs) AS max_doc_freq,
       (SELECT count(*) FROM per_score) AS distinct_scores,
       (SELECT CAST(sum(least(c, 20)) AS BIGINT) FROM per_score) AS report_rows"""
)

DOCUMENT_PROFILES_SQL = (
    "WITH "
    + SCORES_CTE
    + f""",
docs AS (SELECT DISTINCT rel_path AS doc_id FROM corpus_files WHERE {_READABLE})
SELECT d.doc_id,
       coalesce((SELECT count(*) FROM corpus c WHERE c.doc_id = d.doc_id), 0) AS n_lines,
       coalesce((SELECT count(*) FROM tokens t WHERE t.doc_id = d.doc_id), 0) AS raw_tokens,
       coalesce((SELECT count(*) FROM kept k WHERE k.doc_id = d.doc_id), 0) AS kept_tokens,
       coalesce((SELECT count(*) FROM counts x WHERE x.doc_id = d.doc_id), 0) AS distinct_words,
       (SELECT max(score) FROM scores s WHERE s.doc_id = d.doc_id) AS top_score
FROM docs d"""
)

DOC_FREQ_HISTOGRAM_SQL = (
    "WITH "
    + POSTINGS_CTE
    + """
SELECT doc_freq, count(*) AS words, CAST(sum(doc_freq) AS BIGINT) AS postings FROM doc_freqs GROUP BY doc_freq"""
)

HAPAX_WORDS_SQL = (
    "WITH "
    + POSTINGS_CTE
    + """
SELECT word, min(doc_id) AS doc_id FROM counts GROUP BY word HAVING sum(word_count) = 1"""
)

ZERO_IDF_WORDS_SQL = (
    "WITH "
    + POSTINGS_CTE
    + ","
    + N_CTE
    + """
SELECT word, doc_freq FROM doc_freqs, n WHERE n_docs // doc_freq = 1"""
)

# Audits ---------------------------------------------------------------------

STOPWORD_LIST_AUDIT_SQL = r"""
WITH audited AS (
  SELECT line_no, entry,
         CASE
           WHEN line_no > min(line_no) OVER (PARTITION BY entry) THEN 'duplicate'
           WHEN entry = '' OR regexp_matches(entry, '[\x00-\x20]') THEN 'white_space'
           WHEN length(entry) + length(regexp_replace(entry, '[^\x{10000}-\x{10FFFF}]', '', 'g')) < 4 THEN 'too_short'
           WHEN lower(replace(regexp_replace(translate(entry, '-''"0123456789,;.:!?()', '   '),
                                             '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775))) <> entry
             THEN 'not_normalized'
         END AS reason
  FROM stopword_lines
)
SELECT line_no, entry, reason IS NULL AS effective, reason FROM audited"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT line_id, min(input_dir) AS input_dir, min(rel_path) AS rel_path, min(line_no) AS line_no,
       count(*) AS deliveries
FROM corpus_lines GROUP BY line_id HAVING count(*) > 1"""

LATE_LINE_REPORT_SQL = """
WITH unique_lines AS (SELECT DISTINCT line_id, file_modified_at, arrived_at FROM corpus_lines)
SELECT CAST(timezone('UTC', file_modified_at) AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(file_modified_at) > 86400000000) AS late_lines,
       max(epoch_us(arrived_at) - epoch_us(file_modified_at)) / 3600000000.0 AS max_delay_hours
FROM unique_lines GROUP BY 1"""

CORPUS_FILE_AUDIT_SQL = """
WITH per_file AS (
  SELECT input_dir, rel_path, count(DISTINCT line_id) AS delivered_lines, min(arrived_at) AS first_arrival
  FROM corpus_lines GROUP BY input_dir, rel_path
),
audited AS (
  SELECT f.file_id, f.input_dir, f.rel_path,
         CASE WHEN contains(f.rel_path, '/') THEN 'subfolder'
              WHEN starts_with(f.rel_path, '_') OR starts_with(f.rel_path, '.') THEN 'hidden'
              WHEN f.size_bytes = 0 THEN 'empty' ELSE 'read' END AS status,
         coalesce(p.delivered_lines, 0) AS delivered_lines,
         CASE WHEN p.first_arrival IS NULL THEN NULL
              ELSE epoch_us(p.first_arrival) - epoch_us(f.modified_at) > 86400000000 END AS late
  FROM corpus_files f LEFT JOIN per_file p USING (input_dir, rel_path)
)
SELECT file_id, input_dir, rel_path, status, status IN ('read', 'empty') AS counted, delivered_lines, late
FROM audited"""

# Saved stages -----------------------------------------------------------------

# Fields of a saved line, split on TAB.
_SAVED_FIELDS = """
fields AS (
  SELECT row_id, run_id, stage, file_name, line, string_split(line, chr(9)) AS f
  FROM saved_stages WHERE line IS NOT NULL
),
checked AS (
  SELECT *,
    CASE stage
      WHEN 'counts' THEN len(f) = 3 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+')
                         AND coalesce(TRY_CAST(f[3] AS BIGINT) >= 1, false)
      WHEN 'postings' THEN len(f) = 4 AND f[1] <> '' AND f[2] <> ''
                         AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
                         AND coalesce(TRY_CAST(f[3] AS BIGINT) >= 1, false)
                         AND coalesce(TRY_CAST(f[4] AS BIGINT) >= 1, false)
                         AND coalesce(TRY_CAST(f[3] AS BIGINT) <= TRY_CAST(f[4] AS BIGINT), false)
      WHEN 'doc_freqs' THEN len(f) = 2 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+')
                         AND coalesce(TRY_CAST(f[2] AS BIGINT) >= 1, false)
      WHEN 'scores' THEN len(f) = 3 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+(\\.[0-9]+)?')
      WHEN 'conf' THEN len(f) = 2 AND f[1] <> ''
      ELSE false
    END AS valid
  FROM fields
)"""

SAVED_STAGE_VALIDATION_SQL = (
    "WITH "
    + _SAVED_FIELDS
    + """,
groups AS (SELECT DISTINCT run_id, stage FROM saved_stages)
SELECT g.run_id, g.stage,
       CASE WHEN g.stage = 'conf' THEN NULL
            ELSE EXISTS (SELECT 1 FROM saved_stages s WHERE s.run_id = g.run_id AND s.stage = g.stage
                         AND s.file_name = '_SUCCESS') END AS finished,
       (SELECT count(DISTINCT file_name) FROM saved_stages s WHERE s.run_id = g.run_id AND s.stage = g.stage
          AND s.file_name <> '_SUCCESS') AS output_files,
       (SELECT count(*) FROM checked c WHERE c.run_id = g.run_id AND c.stage = g.stage) AS lines,
       (SELECT count(*) FROM checked c WHERE c.run_id = g.run_id AND c.stage = g.stage AND c.valid) AS valid_lines,
       (SELECT count(*) - count(DISTINCT line) FROM checked c WHERE c.run_id = g.run_id AND c.stage = g.stage)
         AS repeated_lines
FROM groups g"""
)

SAVED_COUNTS_SQL = (
    "WITH "
    + _SAVED_FIELDS
    + """
SELECT row_id, run_id, file_name, f[1] AS word, f[2] AS doc_id, CAST(f[3] AS BIGINT) AS word_count
FROM checked WHERE stage = 'counts' AND valid"""
)
SAVED_POSTINGS_SQL = (
    "WITH "
    + _SAVED_FIELDS
    + """
SELECT row_id, run_id, file_name, f[1] AS word, f[2] AS doc_id, CAST(f[3] AS BIGINT) AS word_count,
       CAST(f[4] AS BIGINT) AS doc_length
FROM checked WHERE stage = 'postings' AND valid"""
)
SAVED_DOC_FREQS_SQL = (
    "WITH "
    + _SAVED_FIELDS
    + """
SELECT row_id, run_id, file_name, f[1] AS word, CAST(f[2] AS BIGINT) AS doc_freq
FROM checked WHERE stage = 'doc_freqs' AND valid"""
)
SAVED_SCORES_SQL = (
    "WITH "
    + _SAVED_FIELDS
    + """
SELECT row_id, run_id, file_name, f[1] AS word, f[2] AS doc_id, CAST(f[3] AS DOUBLE) AS score
FROM checked WHERE stage = 'scores' AND valid"""
)

_RUNS = """,
finished AS (SELECT DISTINCT run_id, stage FROM saved_stages WHERE file_name = '_SUCCESS'),
conf_n AS (
  SELECT run_id, f[2] AS v FROM checked WHERE stage = 'conf' AND valid AND f[1] = 'numberOfDocuments'
),
run_n AS (
  SELECT run_id, min(TRY_CAST(v AS BIGINT)) AS n_docs FROM conf_n GROUP BY run_id
  HAVING bool_and(regexp_full_match(v, '[0-9]+') AND coalesce(TRY_CAST(v AS BIGINT) >= 1, false))
     AND count(DISTINCT TRY_CAST(v AS BIGINT)) = 1
)"""

_RUN_REPORT = """,
capped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, score ORDER BY word, doc_id) AS k FROM run_scores
  ) WHERE k <= 20
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY score DESC, word, doc_id) AS rank,
       rtrim(rtrim(printf('%.6f', score), '0'), '.') AS score_text, word, doc_id
FROM capped"""

RESUMED_FROM_SCORES_SQL = (
    "WITH "
    + _SAVED_FIELDS
    + _RUNS
    + """,
run_scores AS (
  SELECT DISTINCT c.run_id, c.line, f[1] AS word, f[2] AS doc_id, CAST(f[3] AS DOUBLE) AS score
  FROM checked c JOIN finished USING (run_id, stage) WHERE c.stage = 'scores' AND c.valid
)"""
    + _RUN_REPORT
)

RESUMED_FROM_COUNTS_SQL = (
    "WITH "
    + _SAVED_FIELDS
    + _RUNS
    + """,
run_counts AS (
  SELECT DISTINCT c.run_id, c.line, f[1] AS word, f[2] AS doc_id, CAST(f[3] AS BIGINT) AS word_count
  FROM checked c JOIN finished USING (run_id, stage) JOIN run_n USING (run_id) WHERE c.stage = 'counts' AND c.valid
),
run_postings AS (
  SELECT *, sum(word_count) OVER (PARTITION BY run_id, doc_id) AS doc_length FROM run_counts
),
run_freqs AS (SELECT run_id, word, count(DISTINCT doc_id) AS doc_freq FROM run_postings GROUP BY run_id, word),
ok_runs AS (
  SELECT run_id, n_docs FROM run_n JOIN (SELECT run_id, max(doc_freq) AS m FROM run_freqs GROUP BY run_id) USING (run_id)
  WHERE m <= n_docs
),
run_scores AS (
  SELECT p.run_id, p.word, p.doc_id,
         CAST(printf('%.9f', p.word_count / p.doc_length * log10(o.n_docs // f.doc_freq)) AS DOUBLE) AS score
  FROM run_postings p JOIN run_freqs f USING (run_id, word) JOIN ok_runs o USING (run_id)
)"""
    + _RUN_REPORT
)

RESUMED_FROM_POSTINGS_SQL = (
    "WITH "
    + _SAVED_FIELDS
    + _RUNS
    + """,
run_postings AS (
  SELECT DISTINCT c.run_id, c.line, f[1] AS word, f[2] AS doc_id, CAST(f[3] AS BIGINT) AS word_count,
         CAST(f[4] AS BIGINT) AS doc_length
  FROM checked c JOIN finished USING (run_id, stage) JOIN run_n USING (run_id)
  WHERE c.stage = 'postings' AND c.valid
),
freq_runs AS (SELECT run_id FROM finished WHERE stage = 'doc_freqs'),
saved_freqs AS (
  SELECT run_id, word, min(doc_freq) AS doc_freq FROM (
    SELECT DISTINCT c.run_id, c.line, f[1] AS word, CAST(f[2] AS BIGINT) AS doc_freq
    FROM checked c WHERE c.stage = 'doc_freqs' AND c.valid AND c.run_id IN (SELECT run_id FROM freq_runs)
  ) GROUP BY run_id, word HAVING count(*) = 1
),
counted_freqs AS (
  SELECT run_id, word, count(DISTINCT doc_id) AS doc_freq FROM run_postings
  WHERE run_id NOT IN (SELECT run_id FROM freq_runs) GROUP BY run_id, word
),
run_freqs AS (
  SELECT * FROM saved_freqs WHERE run_id IN (SELECT run_id FROM run_postings) UNION ALL SELECT * FROM counted_freqs
),
ok_runs AS (
  SELECT run_id, n_docs FROM run_n JOIN (SELECT run_id, max(doc_freq) AS m FROM run_freqs GROUP BY run_id) USING (run_id)
  WHERE m <= n_docs
)
SELECT p.run_id, p.word, p.doc_id,
       CAST(printf('%.9f', p.word_count / p.doc_length * log10(o.n_docs // f.doc_freq)) AS DOUBLE) AS score
FROM run_postings p JOIN run_freqs f USING (run_id, word) JOIN ok_runs o USING (run_id)"""
)

# Topics and similarity ----------------------------------------------------------

TOPIC_KEYWORDS_SQL = (
    "WITH "
    + POSTINGS_CTE
    + r""",
labels AS (SELECT doc_name AS doc_id, lower(regexp_replace(topic, '^\s+|\s+$', '', 'g')) AS topic FROM doc_topics),
tcounts AS (
  SELECT c.word, l.topic, sum(c.word_count) AS word_count FROM counts c JOIN labels l USING (doc_id)
  GROUP BY c.word, l.topic
),
tpost AS (SELECT *, sum(word_count) OVER (PARTITION BY topic) AS doc_length FROM tcounts),
tfreq AS (SELECT word, count(*) AS doc_freq FROM tpost GROUP BY word),
tn AS (SELECT count(DISTINCT topic) AS n_docs FROM tpost),
tscores AS (
  SELECT topic, word,
         CAST(printf('%.9f', word_count / doc_length * log10(n_docs // doc_freq)) AS DOUBLE) AS score
  FROM tpost JOIN tfreq USING (word), tn
)
SELECT topic, CAST(rank AS INTEGER) AS rank, word, score FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY score DESC, word) AS rank FROM tscores
) WHERE rank <= 15"""
)

SIMILAR_DOCUMENT_PAIRS_SQL = (
    "WITH "
    + SCORES_CTE
    + """,
nz AS (SELECT * FROM scores WHERE score <> 0),
norms AS (SELECT doc_id, sqrt(sum(score * score)) AS norm FROM nz GROUP BY doc_id),
w AS (SELECT nz.doc_id, word, score / norm AS weight FROM nz JOIN norms USING (doc_id))
SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, sum(a.weight * b.weight) AS cosine
FROM w a JOIN w b ON a.word = b.word AND a.doc_id < b.doc_id
GROUP BY 1, 2 HAVING sum(a.weight * b.weight) >= 0.5"""
)

NEAR_DUPLICATE_DOCUMENTS_SQL = (
    "WITH "
    + POSTINGS_CTE
    + """,
sizes AS (SELECT doc_id, count(*) AS s FROM counts GROUP BY doc_id),
inter AS (
  SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS i
  FROM counts a JOIN counts b ON a.word = b.word AND a.doc_id < b.doc_id GROUP BY 1, 2
)
SELECT doc_a, doc_b, i / (sa.s + sb.s - i) AS jaccard_est
FROM inter JOIN sizes sa ON sa.doc_id = doc_a JOIN sizes sb ON sb.doc_id = doc_b
WHERE i / (sa.s + sb.s - i) >= 0.8"""
)


# Streaming results once the whole feed is consumed --------------------------------

DAILY_TERM_COUNTS_SQL = (
    "WITH "
    + TIMED_KEPT_CTE
    + """
SELECT CAST(timezone('UTC', file_modified_at) AS DATE) AS day, word, count(*) AS tokens
FROM kept
WHERE epoch_us(arrived_at) < (epoch_us(date_trunc('day', timezone('UTC', file_modified_at))) + 2 * 86400000000)
GROUP BY 1, 2"""
)

NEW_VOCABULARY_SQL = (
    "WITH "
    + TIMED_KEPT_CTE
    + """,
firsts AS (SELECT word, min(arrived_at) AS first_seen FROM kept GROUP BY word)
SELECT f.word, f.first_seen, min(k.doc_id) AS first_doc
FROM firsts f JOIN kept k ON k.word = f.word AND k.arrived_at = f.first_seen
GROUP BY f.word, f.first_seen"""
)

FILE_ARRIVALS_SQL = """
SELECT date_trunc('hour', arrived_at) AS hour, count(*) AS deliveries, count(DISTINCT line_id) AS distinct_lines,
       count(DISTINCT (input_dir, rel_path)) AS files,
       count(DISTINCT line_id) FILTER (WHERE epoch_us(arrived_at) - epoch_us(file_modified_at) > 86400000000)
         AS late_lines
FROM corpus_lines GROUP BY 1"""
