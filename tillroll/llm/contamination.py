"""Benchmark contamination: SimHash fingerprints of item-sized windows, found within a Hamming radius.

Texts are compared as bags of five-word shingles, where a shingle weighs as much as it
occurs.  The steps:

1. A window can only reach the threshold if it shares a shingle with an item.  Each shared
   shingle puts a window of the item's length where the item would lie.
2. Windows and items get a 64-bit SimHash of their weighted shingles.  Fingerprints are cut
   into one block more than the radius, so two within the radius are equal in one block at
   least; there a window meets the items whose shingles put it in its place, and no others.
3. The pairs within the radius are held against the weighted Jaccard similarity itself.

All steps are DataFrame operations.  Only the items' shingles are ever broadcast, and only
while they number at most ``BROADCAST_SHINGLES``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

SHINGLE_WORDS = 5
BITS = 64
RADIUS = 20
SIMILARITY = 0.8
BROADCAST_SHINGLES = 1_000_000


def _hashed(rows: DataFrame, key: str, text_col: str) -> DataFrame:
    """(key, shingles, length) with the hash of every run of five words, and the number of words.

    Words are runs of letters and digits, in lower case.  Fewer than five are one shingle.
    """
    words = F.array_remove(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{N}]+"), "")
    at = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - SHINGLE_WORDS + 1))
    shingles = F.transform(at, lambda i: F.xxhash64(F.slice("words", i, SHINGLE_WORDS)))
    length = F.size("words")
    return rows.select(F.col(key), words.alias("words")).select(
        key, F.when(length > 0, shingles).alias("shingles"), length.alias("length")
    )


def _simhash(shingles: Column) -> Column:
    """Bit b is set if shingles that have it outweigh those that have not."""

    def bit(b: Column) -> Column:
        ones = F.aggregate(
            shingles, F.lit(0), lambda n, h: n + F.call_function("shiftrightunsigned", h, b).bitwiseAND(F.lit(1)).cast("int")
        )
        return F.when(2 * ones > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(
        F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), bit), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)
    )


def _blocks(fingerprint: Column, radius: int) -> Column:
    """The radius + 1 blocks as structs of number and bits."""
    ends = [BITS * k // (radius + 1) for k in range(radius + 2)]
    return F.array(
        *(
            F.struct(
                F.lit(k).alias("number"),
                F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << (end - first)) - 1).cast("long")).alias("bits"),
            )
            for k, (first, end) in enumerate(zip(ends, ends[1:], strict=False))
        )
    )


def _common(a: str, b: str) -> Column:
    """Size of the intersection of two bags; only repeated shingles need counting."""

    def times(bag: str, shingle: Column) -> Column:
        return F.size(F.filter(bag, lambda x: x == shingle))

    single = (F.size(F.array_distinct(a)) == F.size(a)) | (F.size(F.array_distinct(b)) == F.size(b))
    both = F.array_intersect(a, b)
    return F.when(single, F.size(both)).otherwise(
        F.aggregate(both, F.lit(0), lambda n, s: n + F.least(times(a, s), times(b, s)))
    )


def _meetings(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """(n, window, item_id, item, distance): windows and the items they were put in place by, where a block is equal."""
    # Equal windows, as in copied documents, are looked up once.
    kinds = windows.select("item_id", "n", "window").distinct().withColumn("window_hash", _simhash(F.col("window")))
    posted = kinds.select("*", F.explode(_blocks(F.col("window_hash"), radius)).alias("block"))
    index = items.select("*", F.explode(_blocks(F.col("item_hash"), radius)).alias("block"))
    distance = F.bit_count(F.col("window_hash").bitwiseXOR(F.col("item_hash")))
    return posted.join(index, ["item_id", "n", "block"]).select("n", "window", "item_id", "item", distance.alias("distance"))


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = SIMILARITY,
    radius: int = RADIUS,
) -> DataFrame:
    """(doc_id, item_id, similarity, distance, first_word, words): each item a document holds, at its best place.

    An item of fewer than five words matches documents that consist of these words; texts
    without words, or null, never match.  Of equally similar places the first one is given.  Items with the same text are all reported; rows that
    repeat a document's id count as one document, and rows without one are not searched.
    """
    checkpoint_root(docs.sparkSession)
    items = _hashed(benchmark.filter(F.col(item_col).isNotNull()), item_col, item_text_col).dropna().select(
        F.col(item_col).alias("item_id"), F.col("shingles").alias("item"), F.size("shingles").alias("n")
    )
    items = items.dropDuplicates(["item_id", "item"]).withColumn("item_hash", _simhash(F.col("item"))).checkpoint()
    places = items.select("item_id", "n", F.posexplode("item").alias("item_at", "shingle")).checkpoint()
    anchors = F.broadcast(places) if places.count() <= BROADCAST_SHINGLES else places

    texts = _hashed(docs.filter(F.col(id_col).isNotNull()), id_col, text_col).withColumnRenamed(id_col, "doc_id")
    windows = (
        # The outer form, as the other makes Spark compute the shingles once more to filter out texts without any.
        texts.select("doc_id", F.size("shingles").alias("total"), F.posexplode_outer("shingles").alias("at", "shingle"))
        .join(anchors, "shingle")
        .select("doc_id", "item_id", "n", F.greatest(F.lit(0), F.least(F.col("at") - F.col("item_at"), F.col("total") - F.col("n"))).alias("first"))
        .distinct()
        .checkpoint()
    )
    found = docs.join(windows.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_semi")
    filled = (
        _hashed(found, id_col, text_col)
        .withColumnRenamed(id_col, "doc_id")
        .join(windows, "doc_id")
        .select("doc_id", "item_id", "n", "first", "length", F.slice("shingles", F.col("first") + 1, F.col("n")).alias("window"))
        .checkpoint()
    )

    common = _common("window", "item")
    likeness = common / (F.size("window") + F.size("item") - common)
    near = (
        _meetings(filled, items, radius)
        .filter(F.col("distance") <= radius)
        .distinct()
        .withColumn("similarity", likeness)
        .filter(F.col("similarity") >= similarity)
        .select("n", "window", "item_id", "distance", "similarity")
    )
    words = F.least(F.col("n") + SHINGLE_WORDS - 1, F.col("length"))
    best = F.max(F.struct("similarity", (-F.col("first")).alias("back"), (-F.col("distance")).alias("close"), words.alias("words")))
    return (
        filled.join(near, ["item_id", "n", "window"])
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select(
            "doc_id",
            "item_id",
            "best.similarity",
            (-F.col("best.close")).alias("distance"),
            (-F.col("best.back")).alias("first_word"),
            "best.words",
        )
    )


def uncontaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item; columns and values stay as they are."""
    found = benchmark_matches(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs[id_col] == found["found_id"], "left_anti")
