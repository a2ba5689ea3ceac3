"""DataFrame-to-DataFrame operators of the term-weighting job."""
