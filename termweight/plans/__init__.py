"""End-to-end jobs: the scoring pipeline, the word count over two inputs,
restarts from saved stages, and the (spark, tables_dir) job entry points."""
