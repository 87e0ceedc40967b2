"""Near-duplicate documents: MinHash signatures joined by coordinate, links confirmed on full sets.

A document is the set of its distinct five-word shingles, and two documents are linked when
their sets have a Jaccard similarity of at least ``percent`` / 100.  The steps:

1. Each task makes a signature of ``COORDINATES`` minimum hashes per document.  Documents with
   equal sets form one class, and only the class's smallest id goes on.
2. Signatures are posted under each (coordinate, value).  A document that shares fewer than
   ``least_matches`` coordinates with any others can have no partner and drops out.  The rest
   are kept under their rarest postings only: two signatures that agree in that many places
   must meet there.
3. Posting lists with the same smallest document are merged into one neighbourhood, as lists
   of near copies mostly hold the same documents.
4. In a neighbourhood, one block of documents at a time, the coordinates that two signatures
   share are counted.  Pairs with at least ``least_matches`` are confirmed on their full shingle
   sets, whose common shingles a matrix product counts.  The smallest document takes part in
   every block, so all that is connected with it there is one component.
5. Only documents that stayed apart from it still have to meet those of other blocks, which
   they do by pairs of blocks.  The copies of one text, however many, thus take a time that
   grows with their number and not with its square.

``least_matches`` follows from ``percent``: signatures of linked documents agree in fewer places
with a probability below one in ten million, and that is the only way to miss a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.textarrays import blocks, mix, shingle_sets
from tillroll.session import checkpoint_root

COORDINATES = 32
PERCENT = 85
#: Accepted probability that the signatures of two linked documents agree in too few places.
MISS = 1e-7

_rng = np.random.default_rng(851)
_FACTORS = _rng.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_AT_ONCE = 4096
#: Bounds of a block of documents whose sets are compared at once.
BLOCK_DOCS = 1024
BLOCK_SHINGLES = 1_000_000


def least_matches(percent: int) -> int:
    """How many coordinates two documents with a similarity of ``percent`` / 100 share at least: 15 at 85, 12 at 80."""
    alike, fewer = percent / 100, 0.0
    for matches in range(COORDINATES):
        fewer += comb(COORDINATES, matches) * alike**matches * (1 - alike) ** (COORDINATES - matches)
        if fewer >= MISS:
            return max(1, matches)
    return COORDINATES


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), _AT_ONCE):
        part = shingles[None, first : first + _AT_ONCE] * _FACTORS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in blocks(batch.column(1)):
            sets = list(shingle_sets(data, offsets))
            ids = batch.column(0).slice(first, len(sets))
            sums = [[int(mix(s ^ np.uint64(k)).sum().astype(np.int64)) for s in sets] for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(len, sets), pa.int64()), *(pa.array(s, pa.int64()) for s in sums), _lists([_signature(s) if len(s) else s for s in sets])],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in blocks(batch.column(1)):
            sets = list(shingle_sets(data, offsets))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), _lists(sets), _lists([_signature(s) for s in sets])],
                ["doc", "shingles", "signature"],
            )


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    sizes = [len(s) for s in sets]
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1  # a shingle of one set only is in no intersection
    column = (np.cumsum(times > 1) - 1)[column]
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(times[times > 1].size), _AT_ONCE):
        part = slice(*np.searchsorted(column, [first, first + _AT_ONCE]))
        holds = np.zeros((len(sets), _AT_ONCE), np.float32)
        holds[row[part], column[part] - first] = 1
        common += holds @ holds.T
    common[np.arange(len(sets)), np.arange(len(sets))] = sizes
    return common


def _linked(sets: list[np.ndarray], signatures: np.ndarray, matches: int, percent: int) -> np.ndarray:
    """Table of links: pairs that share at least ``matches`` coordinates, confirmed on their full sets."""
    shared = np.zeros((len(sets), len(sets)), np.int8)
    for values in signatures.T:
        shared += values[:, None] == values[None, :]
    linked = shared >= matches
    paired = np.flatnonzero(linked.sum(axis=1) > 1)
    if len(paired):
        common, sizes = _common([sets[k] for k in paired]), np.array([len(sets[k]) for k in paired])
        linked[np.ix_(paired, paired)] &= 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    return linked


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links the first row it is connected with."""
    label = np.arange(len(linked))
    while True:
        lower = np.where(linked, label[None, :], len(linked)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _blocks_needed(which: Column | None = None) -> Column:
    """Aggregate: how many blocks the documents (those that ``which`` holds for) need."""
    rows = F.lit(True) if which is None else which
    return F.ceil(F.greatest(F.count_if(rows) / BLOCK_DOCS, F.sum(F.when(rows, F.col("size"))) / BLOCK_SHINGLES))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    component_id is the smallest id reachable over links, and kept marks the one document of
    each component that has this id.  Empty and null texts have no shingles and stay alone.
    Rows that repeat an id are copies of one another and get the same component; rows without
    an id get a null component and are kept.  Other columns of ``docs`` are not read.
    """
    checkpoint_root(docs.sparkSession)
    matches = least_matches(percent)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(
        _sign, "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>"
    ).checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = (
        signed.filter("n_shingles > 0 and doc_id is not null")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("class_id"))
        .checkpoint()
    )
    firsts = classes.select(F.col("class_id").alias("doc_id"), *same_set)
    leads = signed.join(firsts, ["doc_id", *same_set], "left_semi").dropDuplicates(["doc_id"])

    # Postings under each coordinate and value that at least two classes share.
    posted = leads.select(
        F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"), F.posexplode("signature")
    ).select("doc", "size", F.xxhash64("pos", "col").alias("token"))
    shared = posted.groupBy("token").agg(F.count("*").alias("df")).filter("df > 1")
    own = (
        posted.join(shared, "token")
        .groupBy("doc", "size")
        .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("tokens"))
        .filter(F.size("tokens") >= matches)
        .checkpoint()
    )
    sets = (
        texts.join(own.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi")
        .mapInArrow(_gather, "doc long, shingles array<long>, signature array<long>")
        .dropDuplicates(["doc"])
        .checkpoint()
    )

    postings = own.select(
        "doc", "size", F.explode(F.slice("tokens", F.lit(1), F.size("tokens") - matches + 1)).alias("posting")
    ).select("doc", "size", F.col("posting.token").alias("token"))
    smallest = postings.groupBy("token").agg(F.min("doc").alias("around"))
    near = postings.join(smallest, "token").select("around", "doc", "size").distinct().checkpoint()
    blocks_of = near.groupBy("around").agg(_blocks_needed().alias("blocks"), F.count("*").alias("docs")).filter("docs > 1")
    block = F.array(F.pmod(F.xxhash64("doc"), F.col("blocks")))
    every_block = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = near.join(blocks_of, "around").select(
        "around", "blocks", "doc", F.explode(F.when(F.col("doc") == F.col("around"), every_block).otherwise(block)).alias("block")
    )

    def compare(group: pa.Table) -> pa.Table:
        ids, around = group["doc"].to_numpy(), group["around"].to_numpy()
        shingles = [s.values.to_numpy() for s in group["shingles"]]
        signatures = group["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        sizes = np.array([len(s) for s in shingles])
        first = _groups(_linked(shingles, signatures, matches, percent))
        apart = ~np.isin(first, first[ids == around])
        return pa.table(
            {"around": around, "blocks": group["blocks"], "a": ids[first], "doc": ids, "size": sizes, "apart": apart}
        )

    compared_as = "around long, blocks long, a long, doc long, size long, apart boolean"
    compared = dealt.join(sets, "doc").groupBy("around", "block").applyInArrow(compare, compared_as).checkpoint()

    # Blocks of documents that stayed apart come first; each meets all blocks, the others meet only these.
    unmet = compared.filter("blocks > 1 and doc != around")
    counts = unmet.groupBy("around").agg(_blocks_needed(F.col("apart")).alias("n_apart"), _blocks_needed(~F.col("apart")).alias("n_joined"))
    own_block = F.when(F.col("apart"), F.pmod(F.xxhash64("doc"), F.col("n_apart"))).otherwise(
        F.col("n_apart") + F.pmod(F.xxhash64("doc"), F.col("n_joined"))
    )
    met = F.col("n_apart") + F.when(F.col("apart"), F.col("n_joined")).otherwise(0)
    pairs_of_blocks = (
        unmet.join(counts.filter("n_apart > 0"), "around")
        .select("around", "blocks", "doc", own_block.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), met - 1)).alias("other"))
        .select("around", "blocks", "doc", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    late = pairs_of_blocks.join(sets, "doc").groupBy("around", "low", "high").applyInArrow(compare, compared_as)
    links = compared.union(late).filter("a != doc").select("a", F.col("doc").alias("b"))
    found = components(links)

    labels = classes.join(found.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        *same_set, F.coalesce("component", "class_id").alias("component_id")
    )
    joined = signed.drop("signature").join(labels, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT
) -> DataFrame:
    """``docs`` with one document of each near-duplicate component; all its columns stay as they are."""
    dropped = near_duplicates(docs, id_col, text_col, percent).filter("not kept").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")
