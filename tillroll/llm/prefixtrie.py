"""The trie of conversations: which of them start alike, for how long, and what sharing that saves.

A node stands for a distinct sequence of first turns.  Its name is its smallest conversation
together with its depth.  Whatever is summed over subtrees comes from a centroid decomposition:

1. In a component of the forest, the centroid is the deepest node with at least half of the
   component below it.
2. The total below the centroid is added to every node on the path from there to the
   component's top.
3. Without the centroid the component falls apart, into its children's parts and the rest.
   None of them has more than half of it, so even a chain of turns takes few rounds.

Large components are split by joins over all executors.  Those of bounded size are dealt
out and finished inside tasks.  The path to a node is read from the turns of its conversation,
so nothing follows pointers step by step.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Nodes of a component that one task finishes.
COMPONENT_NODES = 10_000
_LOW = 0xFFFFFFFF
_PARTS = ["_p0", "_p1", "_p2", "_p3"]
_TOP = ["top_conv", "top_depth"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, length, prefix, bytes): one row a turn, with a digest of all turns up to it.

    A conversation of any length is cut into slices.  Sums over earlier slices are added, so no
    task needs all of its turns.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    placed = (
        turns.where(F.col("conv_id").isNotNull())
        .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *filled)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            "conv_id",
            F.monotonically_increasing_id().alias("place"),
            F.octet_length("text").cast("long").alias("bytes"),
            F.xxhash64("role", "text").alias("one"),
            F.xxhash64(F.lit("turn"), "text", "role").alias("two"),
        )
        .withColumn("slice", F.shiftright("place", 33))
        .checkpoint()
    )
    slice_ = ["conv_id", "slice"]
    every = Window.partitionBy("conv_id")
    earlier = every.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(*slice_).agg(F.min("place").alias("start"), F.count("*").alias("n")).select(
        *slice_, "start", F.sum("n").over(every).alias("length"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    rows = placed.join(counts, slice_).withColumn("depth", F.col("place") - F.col("start") + F.col("before") + 1)
    hashes = [F.xxhash64("depth", "one"), F.xxhash64("depth", "two")]
    halves = [half for h in hashes for half in (h.bitwiseAND(_LOW), F.shiftrightunsigned(h, 32))]
    rows = rows.select(*slice_, "place", "depth", "length", "bytes", *(h.alias(p) for h, p in zip(halves, _PARTS, strict=True)))
    sums = rows.groupBy(*slice_).agg(*(F.sum(p).alias(p) for p in _PARTS)).select(
        *slice_, *(F.coalesce(F.sum(p).over(earlier), F.lit(0)).alias(f"{p}_before") for p in _PARTS)
    )
    so_far = Window.partitionBy(*slice_).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.sum(p).over(so_far) + F.col(f"{p}_before") for p in _PARTS]
    digest = F.md5(F.concat_ws(",", "depth", *totals))
    return rows.join(sums, slice_).select("conv_id", "depth", "length", digest.alias("prefix"), "bytes")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node_conv, depth, conv_id) to one row a node and batch with its ids, comma-joined."""
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        found = []
        for node, members in groupby(rows, key=lambda row: row[:2]):
            ids = [row[2] for row in members]
            found.append((*node, ids[0], ",".join(map(str, ids))))
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), ["node_conv", "depth", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose parts come in order; only the running digest is kept."""
    names = ["node_conv", "depth", "ends_sha256"]
    node, digest = None, None
    for batch in batches:
        done = []
        for conv, depth, _, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if node != (conv, depth):
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done, strict=True))), names)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node_conv, depth, ends_sha256) of the conversations that end at each node.

    A node may end any number of conversations: their ids are joined in sorted slices first.
    """
    order = ["node_conv", "depth", "conv_id"]
    parts = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _joined_ids, "node_conv long, depth long, first long, ids string"
    )
    dealt = parts.repartition("node_conv", "depth").sortWithinPartitions("node_conv", "depth", "first")
    return dealt.mapInArrow(_digests, "node_conv long, depth long, ends_sha256 string")


def decompose(parents: list[int], values: list[tuple[int, ...]]) -> list[list[int]]:
    """Sums of ``values`` over the subtree of every node of a forest, by centroid decomposition.

    ``parents`` has places in the same list, -1 for tops; parents come before their children.
    """
    sums = [list(value) for value in values]
    size, part = [0] * len(parents), [0] * len(parents)
    names = 0
    waiting: list[list[int]] = [[*range(len(parents))]]
    while waiting:
        nodes = waiting.pop()
        names += 1
        for v in nodes:
            size[v], part[v] = 1, names
        for v in reversed(nodes):
            if parents[v] >= 0 and part[parents[v]] == names:
                size[parents[v]] += size[v]
        centroid = max((v for v in nodes if 2 * size[v] >= len(nodes)), default=-1)
        pieces: dict[int, list[int]] = {}
        owner = {centroid: centroid}
        for v in nodes:  # the child of the centroid above each node, if there is one
            above = parents[v]
            if v != centroid:
                owner[v] = v if above == centroid >= 0 else owner.get(above, -1) if above >= 0 and part[above] == names else -1
                if centroid < 0 and owner[v] < 0:
                    owner[v] = v  # several small trees: each is a component of its own
                pieces.setdefault(owner[v], []).append(v)
        if centroid >= 0:
            below = [v for v in nodes if v == centroid or owner[v] >= 0]
            total = [sum(column) for column in zip(*(values[v] for v in below), strict=True)]
            sums[centroid] = [s + t - own for s, t, own in zip(sums[centroid], total, values[centroid], strict=True)]
            v = parents[centroid]
            while v >= 0 and part[v] == names:
                sums[v] = [s + t for s, t in zip(sums[v], total, strict=True)]
                v = parents[v]
        waiting += [piece for piece in pieces.values() if len(piece) > 1]
    return sums


def _finish(group: pa.Table) -> pa.Table:
    """Whole components of one task: adds the sums over subtrees inside them."""
    group = group.sort_by("depth")
    conv, depth, parent, top, leaf, saved, more_leaves, more_saved = (
        group[c].to_pylist()
        for c in ("node_conv", "depth", "parent_conv", "top_depth", "leaf", "saved", "n_leaves", "saved_tokens")
    )
    place = {node: k for k, node in enumerate(zip(conv, depth, strict=True))}
    parents = [place[p, d - 1] if d > t else -1 for p, d, t in zip(parent, depth, top, strict=True)]
    sums = decompose(parents, list(zip(leaf, saved, strict=True)))
    leaves = [a + b[0] for a, b in zip(more_leaves, sums, strict=True)]
    tokens = [a + b[1] for a, b in zip(more_saved, sums, strict=True)]
    return pa.table({"node_conv": conv, "depth": depth, "n_leaves": leaves, "saved_tokens": tokens})


def _split(nodes: DataFrame, members: DataFrame, limit: int) -> DataFrame:
    """Split components at their centroids until none has over ``limit`` nodes.

    ``weight`` counts the turns below a node within its component.  The sums over what was cut
    off below a node gather in n_leaves and saved_tokens.
    """
    while True:
        large = nodes.groupBy(*_TOP).agg(F.count("*").alias("n"), F.max("weight").alias("whole")).where(F.col("n") > limit)
        half = nodes.join(large, _TOP).where(2 * F.col("weight") >= F.col("whole"))
        deepest = half.groupBy(*_TOP).agg(F.max(F.struct("depth", -F.col("node_conv"), "weight")).alias("c"))
        centroids = deepest.select(
            *_TOP, (-F.col("c.col2")).alias("c_conv"), F.col("c.depth").alias("c_depth"), F.col("c.weight").alias("c_weight")
        ).checkpoint()
        if centroids.isEmpty():
            return nodes
        through = members.join(
            centroids, (members["node_conv"] == centroids["c_conv"]) & (members["depth"] == centroids["c_depth"])
        ).select(F.col("conv_id").alias("through"), *_TOP, "c_depth")
        onward = members.select(F.col("conv_id").alias("through"), (F.col("depth") - 1).alias("c_depth"), F.col("node_conv").alias("child"))
        through = through.join(onward, ["through", "c_depth"], "left").withColumnRenamed("through", "node_conv")
        marked = nodes.join(through, ["node_conv", *_TOP], "left").withColumn(
            "below", F.coalesce(F.col("depth") >= F.col("c_depth"), F.lit(False))
        ).checkpoint()
        totals = marked.where("below").groupBy(*_TOP).agg(F.sum("leaf").alias("t_leaf"), F.sum("saved").alias("t_saved"))
        climbed = centroids.join(totals, _TOP)
        path = members.join(
            climbed, (members["conv_id"] == climbed["c_conv"]) & members["depth"].between(F.col("top_depth"), F.col("c_depth"))
        ).select("node_conv", "depth", "t_leaf", "t_saved", "c_weight")
        centre = F.col("below") & (F.col("depth") == F.col("c_depth"))
        added = [
            (F.col(out) + F.coalesce(F.col(total), F.lit(0)) - F.when(centre, F.col(own)).otherwise(0)).alias(out)
            for out, total, own in (("n_leaves", "t_leaf", "leaf"), ("saved_tokens", "t_saved", "saved"))
        ]
        nodes = marked.join(path, ["node_conv", "depth"], "left").select(
            "node_conv", "depth", "parent_conv", "leaf", "saved", *added,
            F.when(centre, F.col("node_conv")).when(F.col("below"), F.col("child")).otherwise(F.col("top_conv")).alias("top_conv"),
            F.when(centre, F.col("depth")).when(F.col("below"), F.col("c_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
            F.when(centre, 0).otherwise(F.col("weight") - F.coalesce("c_weight", F.lit(0))).alias("weight"),
        ).checkpoint()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, component_nodes: int = COMPONENT_NODES) -> DataFrame:
    """One row for each distinct sequence of first turns (role, text) of ``turns``.

    ``turns`` has conv_id, turn, role and text.  A conversation's turns count in order of turn,
    null first, then role and text; null roles and texts are empty.  Turns without conv_id are
    left out.  ``conversations`` (conv_id) can name conversations that may have no turns.
    Without any conversation there are no nodes.

    Columns: conv_id, the smallest conversation that starts so; depth, 0 for the root;
    parent_conv_id; n_convs, conversations that start so; n_children; n_leaves, nodes without
    children in the subtree; saved_tokens, the bytes that the subtree saves if every turn is kept
    once; ends_sha256, the digest of the ids that end here, rising and comma-joined.
    """
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    ids = ids.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct().checkpoint()
    root, n_convs = ids.agg(F.min("conv_id"), F.count("*")).first()
    rows = _prefixes(turns).checkpoint()
    named = rows.groupBy("prefix").agg(
        F.min("conv_id").alias("node_conv"),
        F.max("depth").alias("depth"),
        F.count("*").alias("n_convs"),
        F.max("bytes").alias("bytes"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    ).checkpoint()
    members = rows.join(named.select("prefix", "node_conv"), "prefix").select(
        "conv_id", "depth", "node_conv", (F.col("depth") == F.col("length")).alias("last")
    ).checkpoint()

    parents = members.select(F.col("conv_id").alias("node_conv"), (F.col("depth") + 1).alias("depth"), F.col("node_conv").alias("parent_conv"))
    tops = members.where("depth = 1").select(F.col("conv_id").alias("node_conv"), F.col("node_conv").alias("top_conv"))
    nodes = named.drop("prefix").join(parents, ["node_conv", "depth"], "left").join(tops, "node_conv").checkpoint()
    children = nodes.where("depth > 1").groupBy(F.col("parent_conv").alias("node_conv"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    nodes = nodes.join(children, ["node_conv", "depth"], "left").fillna(0, ["n_children"]).checkpoint()

    forest = nodes.select(
        "node_conv", "depth", "parent_conv", "top_conv", F.lit(1).cast("long").alias("top_depth"), "weight",
        (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
        F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
    )
    forest = _split(forest, members, component_nodes)
    tasks = max(1, -(-nodes.count() // component_nodes))
    dealt = forest.withColumn("_task", F.pmod(F.hash(*_TOP), F.lit(tasks)))
    sums = dealt.groupBy("_task").applyInArrow(_finish, "node_conv long, depth long, n_leaves long, saved_tokens long")
    inner = nodes.join(sums, ["node_conv", "depth"]).checkpoint()

    columns = ["node_conv", "depth", "parent_conv", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = inner.where("depth = 1").agg(
        F.lit(root).cast("long").alias("node_conv"),
        F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv"),
        F.lit(n_convs).cast("long").alias("n_convs"),
        F.count("*").alias("n_children"),
        F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
    ).where("n_convs > 0")
    every = inner.withColumn("parent_conv", F.coalesce("parent_conv", F.lit(root))).select(*columns).unionByName(whole.select(*columns))
    silent = ids.join(members.where("depth = 1"), "conv_id", "left_anti")
    ends = members.where("last").select("node_conv", "depth", "conv_id").unionByName(
        silent.select(F.lit(root).cast("long").alias("node_conv"), F.lit(0).cast("long").alias("depth"), "conv_id")
    )
    return every.join(_end_digests(ends), ["node_conv", "depth"], "left").select(
        F.col("node_conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
