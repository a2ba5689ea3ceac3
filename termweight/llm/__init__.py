"""Preparation of training data for language models.

Fingerprints, filters, near-copy joins, token counts, language-model scores,
source mixing and binary token files over a table of documents (doc_id, text,
and whatever other columns it has). Nothing else in the package imports this
subpackage.
"""
