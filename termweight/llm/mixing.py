"""Mixing sources of documents to target weights.

Each source may give a share of all words that follows its weight, but at most
``max_passes`` times its own size. Whole passes over a source are exact; of the
last, partial pass every document has a fixed place in [0, 2^60) by hash, and a
source takes the documents below a threshold. Thresholds come from histograms:
words are summed by source and hash bucket, the bucket in which the budget runs
out is split again, and no document is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweight.session import stored

WEIGHTS = (5, 2, 1)
_BITS, _LEVEL = 60, 12


def n_words(column: str = "text") -> Column:
    """Number of words: runs of bytes other than space and TAB to CR."""
    return F.coalesce(F.regexp_count(F.col(column).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def place() -> Column:
    """A document's place by hash. Rows that are equal in id and text share it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 64 - _BITS)


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = 3) -> DataFrame:
    """source_key, source_size and target from one row per source.

    Sources in code-point order, null last, take the weights in turn. All words
    are shared by weight, and what a source cannot take is shared anew among
    the others: the targets are min(max_passes * size, weight * level), with the
    level at which they add up to all words. Reads one row per source only.
    """
    order = Window.orderBy(F.col("source_key.missing"), F.col("source_key.name"))
    turn = F.array(*[F.lit(float(w)) for w in weights])[(F.row_number().over(order) - 1) % len(weights)]
    rows = sizes.withColumn("weight", turn).withColumn("most", max_passes * F.col("source_size").cast("double"))
    # With sources ordered by the level at which they are full, the first i of them full
    # leave a level of (all - their most) / (weights of the rest); the first that holds counts.
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source_key"))
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / rest)
    at = F.col("most") / F.col("weight")
    holds = F.when(F.col("level") <= at, F.struct(at.alias("at"), F.col("level").alias("level")))
    rows = rows.withColumn("level", F.min(holds).over(everything)["level"])
    target = F.least(F.col("most"), F.col("weight") * F.coalesce("level", F.lit(float("inf"))))
    return rows.select("source_key", "source_size", target.alias("target"))


def _threshold(rows: DataFrame, gaps: DataFrame) -> DataFrame:
    """The place below which a source's ``rows`` (source_key, place, size) fit
    into its ``gap``: source_key, below, and the gap that stays open."""
    state = gaps.select("source_key", "gap", F.lit(0).cast("bigint").alias("prefix"))
    done = None
    for shift in range(_BITS - _LEVEL, -1, -_LEVEL):
        inside = rows.join(state, "source_key").where(F.shiftright("place", shift + _LEVEL) == F.col("prefix"))
        buckets = inside.groupBy("source_key", "gap", F.shiftright("place", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs")
        )
        running = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        over = buckets.withColumn("sum", F.sum("words").over(running)).where(F.col("sum") > F.col("gap"))
        first = over.groupBy("source_key").agg(F.min_by(F.struct("gap", "bucket", "words", "docs", "sum"), "bucket").alias("b"))
        # At most one row per source and level.
        first = first.select("source_key", "b.*").withColumn("gap", F.col("gap") - (F.col("sum") - F.col("words")))
        first = stored(first, "mix-boundary")
        last = F.lit(shift == 0) | (F.col("docs") == 1)
        ended = first.where(last).select("source_key", "gap", (F.col("bucket") * 2**shift).alias("below"))
        done = ended if done is None else done.unionByName(ended)
        state = first.where(~last).select("source_key", "gap", F.col("bucket").alias("prefix"))
        if state.isEmpty():
            break
    return done


def mixing_plan(sized: DataFrame, sources: DataFrame, tiers: int = 3) -> DataFrame:
    """What each source takes: source_key, source_size, target, passes (whole
    ones) and limits, an array of (below, most).

    A document gets one more pass if its place lies below the first threshold.
    The gap left there is smaller than the next document, so further, nested
    thresholds fill it with documents of at most its size.
    """
    plan = sources.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("gap", F.col("target") - F.col("passes") * F.col("source_size"))
    plan = stored(plan.withColumn("limits", F.array().cast("array<struct<below:bigint,most:double>>")), "mix-plan")
    for _ in range(tiers):
        open_rows = sized.where("size > 0").join(plan.select("source_key", "limits", F.col("gap").alias("most")), "source_key")
        open_rows = open_rows.where(~taken_once() & (F.col("size") <= F.col("most"))).select("source_key", "place", "size")
        # A source whose open documents all fit has no boundary: it takes them all.
        total = open_rows.groupBy("source_key").agg(F.sum("size").alias("open"))
        found = _threshold(open_rows, plan.select("source_key", "gap")).withColumnRenamed("gap", "left")
        plan = plan.join(total, "source_key", "left").join(found, "source_key", "left")
        step = F.struct(F.coalesce("below", F.lit(2**_BITS)).alias("below"), F.col("gap").alias("most"))
        left = F.coalesce("left", F.col("gap") - F.coalesce("open", F.lit(0)))
        limits = F.concat("limits", F.array(step)).alias("limits")
        plan = stored(plan.select("source_key", "source_size", "target", "passes", left.alias("gap"), limits), "mix-plan")
    # Last, the smallest document that is left, if taking it comes nearer than the gap.
    rest = sized.where("size > 0").join(plan.select("source_key", "limits"), "source_key").where(~taken_once())
    least = rest.groupBy("source_key").agg(F.min(F.struct("size", "place")).alias("least"))
    step = F.struct((F.col("least.place") + 1).alias("below"), F.col("least.size").cast("double").alias("most"))
    nearer = F.col("least.size") < 2 * F.col("gap")
    limits = F.when(nearer, F.concat("limits", F.array(step))).otherwise(F.col("limits"))
    plan = plan.join(least, "source_key", "left").select("source_key", "source_size", "target", "passes", limits.alias("limits"))
    return stored(plan, "mix-plan")


def taken_once() -> Column:
    """Whether a document takes part in its source's partial pass."""
    return F.exists("limits", lambda t: (F.col("place") < t["below"]) & (F.col("size") <= t["most"]))


def _source_key() -> Column:
    return F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))


def plan_for(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = 3) -> tuple[DataFrame, DataFrame]:
    """The sized documents (doc_id, source_key, place, size), kept in the
    session's shared folder, and the mixing plan for them."""
    sized = stored(docs.select("doc_id", _source_key().alias("source_key"), place().alias("place"), n_words().alias("size")), "mix")
    sizes = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    return sized, mixing_plan(sized, stored(targets(sizes, weights, max_passes), "mix-targets"))


def mixture(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken for every document: the
    words that the mix takes from it, repeats counted. Documents without words
    give nothing; reruns agree."""
    sized, plan = plan_for(docs)
    taken = F.col("size") * (F.col("passes") + taken_once().cast("int"))
    return sized.join(plan, "source_key").select("doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as its source's plan takes
    it, columns unchanged. Documents without words are not part of a mix."""
    _, plan = plan_for(docs)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _source_key().alias("source_key"), place().alias("place"), n_words().alias("size"))
    times = (F.col("passes") + taken_once().cast("int")).cast("int")
    kept = rows.join(plan, "source_key").where((F.col("size") > 0) & (times > 0))
    return kept.withColumn("copy", F.explode(F.array_repeat(F.lit(0), times))).select("doc.*")
