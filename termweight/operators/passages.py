"""Passage search: where documents hold the words of a query close together.

Only words that some query holds are indexed, with their positions. Most pairs
of query and document are never looked at in detail: a document is left out as
soon as all query words in it together weigh less than passages already known.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweight.functions.text import normalize, token_array
from termweight.operators.ranking import top_k_per_group
from termweight.operators.scoring import idf_ratio
from termweight.operators.tokens import normalize_text, tokenize
from termweight.session import checkpoint_root, work_dir

SLACK = 1e-6  # above any difference that the order of a sum makes


def best_passage(words: list[tuple[float, list[int]]], width: int) -> tuple[float, int, int]:
    """Weight, number of tokens and start of the best run of at most ``width``
    tokens, given weight and positions of each word: the greatest weight of
    distinct words, then the fewest tokens, then the earliest start."""
    hits = sorted((at, word) for word, (_, places) in enumerate(words) for at in places)
    last: dict[int, int] = {}  # word -> its last position, longest ago first
    best = (0.0, 0, 0)
    for at, word in hits:
        last.pop(word, None)
        last[word] = at
        while at - (start := next(iter(last.values()))) >= width:
            del last[next(iter(last))]
        weight = round(math.fsum(words[w][0] for w in last), 9)
        best = min(best, (-weight, at - start + 1, start))
    return -best[0], best[1], best[2]


def word_places(docs: DataFrame, query_words: DataFrame) -> DataFrame:
    """doc_id, word and places (token positions) of the query words in ``docs``."""
    tokens = tokenize(normalize_text(docs.select("doc_id", "text")))
    wanted = query_words.select("word").distinct()
    return tokens.join(wanted, "word", "left_semi").groupBy("doc_id", "word").agg(F.collect_list("pos").alias("places"))


def _best_passages(pairs: DataFrame, terms: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """item_id, doc_id, weight, tokens and start for every pair (item_id, doc_id)."""

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [best_passage([(w["weight"], w["places"]) for w in words], width) for words in batch["words"]]
            found = pd.DataFrame(found, columns=["weight", "tokens", "start"])
            yield pd.concat([batch[["item_id", "doc_id"]].reset_index(drop=True), found], axis=1)

    words = pairs.select("item_id", "doc_id").join(terms.select("item_id", "word", "weight"), "item_id").join(places, ["doc_id", "word"])
    grouped = words.groupBy("item_id", "doc_id").agg(F.collect_list(F.struct("weight", "places")).alias("words"))
    return grouped.mapInPandas(searched, "item_id bigint, doc_id bigint, weight double, tokens int, start int")


def passage_search(docs: DataFrame, query_words: DataFrame, k: int = 10, width: int = 30) -> DataFrame:
    """The ``k`` best documents of each query: item_id, rank, doc_id, weight and passage.

    ``query_words`` has the kept words (item_id, word) of the queries. A word
    weighs log10(N div doc_freq) over all rows of ``docs``. Documents rank by the
    weight of their best passage, then by its length, then by doc_id. Words in
    more than half of the documents weigh nothing, and documents without
    weight are not found. Rows without an id are left out.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs, query_words = docs.where("doc_id IS NOT NULL"), query_words.where("item_id IS NOT NULL").select("item_id", "word").distinct()
    n_docs = docs.count()
    places = word_places(docs, query_words).checkpoint()
    freqs = places.groupBy("word").agg(F.count(F.lit(1)).alias("doc_freq"))
    weight = F.log10(idf_ratio(n_docs, F.col("doc_freq"))).alias("weight")
    terms = query_words.join(freqs, "word").select("item_id", "word", "doc_freq", weight).where("weight > 0")

    # k documents hold any word with that many documents, so nothing lighter than the
    # heaviest of these is found. Documents with only light words stay below it.
    item = Window.partitionBy("item_id")
    reached = F.coalesce(F.max(F.when(F.col("doc_freq") >= k, F.col("weight"))).over(item), F.lit(0.0))
    lighter = F.sum("weight").over(item.orderBy("weight", "word").rowsBetween(Window.unboundedPreceding, 0))
    terms = terms.select("*", (lighter + SLACK < reached).alias("light")).checkpoint()
    rest = terms.groupBy("item_id").agg(F.sum(F.when(F.col("light"), F.col("weight")).otherwise(0.0)).alias("rest"))
    met = terms.where(~F.col("light")).join(places.select("doc_id", "word"), "word")
    bounds = met.groupBy("item_id", "doc_id").agg(F.sum("weight").alias("bound")).join(rest, "item_id")
    bounds = bounds.select("item_id", "doc_id", (F.col("bound") + F.col("rest")).alias("bound")).checkpoint()

    # The most promising documents show what weight a passage needs.
    first = top_k_per_group(bounds, "item_id", [F.col("bound").desc(), F.col("doc_id")], k)
    needed = _best_passages(first, terms, places, width).groupBy("item_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("weight")).otherwise(0.0).alias("needed")
    )
    open_pairs = bounds.join(needed, "item_id").where(F.col("bound") + SLACK >= F.col("needed"))
    order = [F.col("weight").desc(), F.col("tokens"), F.col("doc_id")]
    best = top_k_per_group(_best_passages(open_pairs, terms, places, width), "item_id", order, k)

    # Read back, the few rows have a known size, and no text moves to meet them.
    path = work_dir(spark, "passages")
    best.write.parquet(path)
    best = spark.read.schema(best.schema).parquet(path)
    text = F.array_join(F.slice(token_array(normalize(F.col("text"))), F.col("start") + 1, F.col("tokens")), " ")
    return best.join(docs.select("doc_id", "text"), "doc_id").select("item_id", "rank", "doc_id", "weight", text.alias("passage"))
