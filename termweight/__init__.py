"""termweight: term weighting of large text collections on Spark.

Documents are cleaned, tokenized and filtered, words are counted per document
and documents per word, and every (word, document) pair is weighted by how
frequent the word is in its document and how rare it is in the collection.
Every step is a DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst plans, prunes and pipelines the whole job.
"""

__version__ = "0.1.0"
