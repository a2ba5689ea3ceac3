"""Document fingerprints from spot signatures.

A spot is a common word (an anchor) together with the content words that
follow it. Boilerplate and rewritten markup have few such chains, running text
has many, so the set of a text's chains tells texts apart while small edits
change only the chains they touch. Two sets are compared by their Jaccard
index, which their sizes alone bound from above: min / max.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.llm.text import utf8

# Common words of English, German, French and Spanish that open a spot.
ANCHORS = frozenset(
    """a an and are as at be by for from has he in is it not of on or that the this to was were will with
    auf das dem den der des die ein eine ist mit nicht sich und von zu
    au dans du elle en est et il la le les par pas pour que qui sur un une
    como con del el es las los más no para por se su una y""".encode().split()
)

_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def spot_signatures(text: bytes, chain: int = 2) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the spots of a UTF-8 text.

    A spot is an anchor and the next ``chain`` content words, fewer at the end
    of the text. Case and punctuation of ASCII do not count. A text with hardly
    any anchor (another language) has a spot at every word, one without letters
    or digits at its raw tokens; a text of white space only has none.
    """
    lowered = text.lower()
    tokens = lowered.translate(_PLAIN).split() or lowered.split()
    content, anchors = [], []
    for word in tokens:
        if word in ANCHORS:
            anchors.append((word, len(content)))
        else:
            content.append(word)
    if len(anchors) < len(tokens) / 20:
        content, anchors = tokens, [(b"", i) for i in range(len(tokens))]
    spots = [zlib.crc32(b" ".join((word, *content[i : i + chain]))) for word, i in anchors]
    return np.unique(np.array(spots, np.uint32))


def encoded(signatures: np.ndarray) -> str:
    """A signature set as text: base64 of the sorted little-endian values."""
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def decoded(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard index of two sorted distinct sets; two empty sets are alike.

    The sizes bound the index by min / max. A pair whose bound lies under
    ``least`` is pruned: it gets 0 without a look at the members.
    """
    if not len(a) and not len(b):
        return 1.0
    small, large = sorted((len(a), len(b)))
    if not small or small < least * large:
        return 0.0
    both = np.concatenate((a, b))
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (small + large - shared)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs`` (doc_id, text); null
    texts count as empty, equal texts have equal fingerprints."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: encoded(spot_signatures(bytes(t))))

    return docs.select("doc_id", of(utf8()).alias("fingerprint"))


def near_copies(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of fingerprints of at least ``threshold``: a, b, jaccard, where
    a < b are the smallest doc_id of each distinct fingerprint.

    Fingerprints are partitioned by set length, each partition spanning a
    factor of 1 / threshold, so that only equal and neighbouring partitions can
    hold alike sets. In them, two alike sets share one of their first
    (1 - threshold) * size + 1 signatures; those are joined, pairs whose sizes
    differ too much are pruned, and the rest are compared in full.
    """
    step = float(np.log(1 / threshold)) + 1e-12
    size = F.length(F.unbase64("fingerprint")) / 4
    sets = (
        prints.where(F.col("fingerprint") != "")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"))
        .withColumn("size", size.cast("int"))
        .withColumn("part", F.floor(F.log("size") / step))
    )

    @F.pandas_udf("array<bigint>")
    def first(prints: pd.Series) -> pd.Series:
        def prefix(text: str) -> np.ndarray:
            members = decoded(text)
            return members[: len(members) - int(np.ceil(threshold * len(members) - 1e-9)) + 1].astype(np.int64)

        return prints.map(prefix)

    keyed = sets.select("id", "size", "part", F.explode(first("fingerprint")).alias("spot"))
    near = keyed.select(F.col("id").alias("b"), F.col("size").alias("size_b"), "spot", F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    found = (
        keyed.withColumnsRenamed({"id": "a", "size": "size_a"})
        .join(near, ["part", "spot"])
        .where((F.col("a") != F.col("b")) & (F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-9))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(decoded(x), decoded(y), threshold) for x, y in zip(a, b)], dtype="float64")

    side = lambda x: sets.select(F.col("id").alias(x), F.col("fingerprint").alias(f"print_{x}"))
    scored = found.join(side("a"), "a").join(side("b"), "b").withColumn("jaccard", compared("print_a", "print_b"))
    return scored.where(F.col("jaccard") >= threshold - 1e-12).select("a", "b", "jaccard")


def _with_successors(docs: DataFrame) -> DataFrame:
    """(doc_id, text, part, border) where ``part`` is a range of doc_id, highest
    first, and the first row of each part also stands at the end of the part
    before it (that of the very first at the end of the last) as its border.
    So each row finds its successor in its own part, and texts move once."""
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63)))
    docs = docs.select("doc_id", utf8().alias("text"), key.alias("key"), (-key.cast("double")).alias("down"))
    cuts = sorted(set(docs.approxQuantile("down", [i / parts for i in range(1, parts)], 0.25 / parts)))
    ranges = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="down", outputCol="part")
    dealt = ranges.transform(docs).withColumn("part", F.col("part").cast("int"))
    # As many rows as parts.
    firsts = sorted(tuple(r) for r in dealt.groupBy("part").agg(F.max("key")).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    borders = spark.createDataFrame(before, "key bigint, before int")
    own = F.struct("part", F.lit(False).alias("border"))
    copy = F.struct(F.col("before").alias("part"), F.lit(True).alias("border"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))
    placed = dealt.join(F.broadcast(borders), "key", "left").withColumn("place", F.explode(places))
    return (
        placed.select("doc_id", "text", "key", "place.part", "place.border")
        .repartition("part")
        .sortWithinPartitions("part", "border", F.desc("key"), "text")
    )


def edit_robustness(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell a light edit from another text.

    Every document is edited by putting the start of its successor (by
    descending doc_id; the first follows the last) in place of its own last
    third. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited (likeness to the edited text) and near_next
    (likeness to the successor). Null texts count as empty, null ids come last,
    rows of equal id follow each other by text; a lone document is its own
    successor.
    """

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, raw, part, border in zip(batch["doc_id"], batch["text"], batch["part"], batch["border"]):
                text, spots = str(raw, "utf-8", "replace"), spot_signatures(raw)
                if last and last[0] == part:
                    _, last_id, last_text, last_spots = last
                    cut = len(last_text) // 3
                    edited = (last_text[: len(last_text) - cut] + text[:cut]).encode()
                    changed = spot_signatures(edited)
                    rows.append(
                        (
                            None if pd.isna(last_id) else int(last_id),
                            len(last_text),
                            hashlib.sha256(edited).hexdigest(),
                            encoded(last_spots),
                            encoded(changed),
                            likeness(last_spots, changed),
                            likeness(last_spots, spots),
                        )
                    )
                last = None if border else (part, doc_id, text, spots)
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    schema = (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    names = [column.split()[0] for column in schema.split(", ")]
    return _with_successors(docs).select("doc_id", "text", "part", "border").mapInPandas(compared, schema)
