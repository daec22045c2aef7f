"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Each row is a leaf.  The leaves of a source, in the order of their ids, are hashed in runs of three, then the digests of
the runs in runs of three, and so on up to the source's digest; the digests of all sources lead to the root in the same way.
Whoever holds the root can check a single row with the few digests beside its path, without the other rows.

The trees are rolled up in blocks of 2,187 nodes.  Within a block, the base-3 digits of a node's rank are grouped
away one after the other, and each group nests its nodes as structs below their common digest.  One transform over the
finished nest then gives all of its nodes their proofs, without a join.  Only the blocks themselves, one row for
thousands of leaves, take the part of the path above them by a join.  A block never grows, so a source may hold any share of the rows.

Rows without a source form a source of their own, which comes first.  Null ids come before the others; rows that share an id are in
the order of their digests, and equal rows are leaves of their own.  An empty table has no proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstream.workspace import materialize

RUN = 3
LEVELS = 7


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each after its length in bytes, so that values can't be shifted between columns; ``-`` is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def root_from(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the digests beside its path."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests beside a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's rank in its tree, from 0, and the number of levels above it.

    The nodes are sorted by range, so a large tree spans many tasks; a table with one row for each tree and task has what comes before.
    """
    order = ("tree", *order, "row")
    rows = nodes.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialize(rows.drop("row").withColumn("place", F.monotonically_increasing_id()).withColumn("task", F.shiftright("place", 33)))
    tree = Window.partitionBy("tree")
    spans = rows.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    spans = spans.select("tree", "task", "first", F.sum("n").over(tree).alias("size"), (F.sum("n").over(tree.orderBy("task")) - F.col("n")).alias("before"))
    levels = F.size(F.filter(F.array(*[F.lit(RUN**k) for k in range(39)]), lambda power: power < F.col("size")))
    return rows.join(spans, ["tree", "task"]).select("tree", "node", (F.col("place") - F.col("first") + F.col("before")).alias("rank"), levels.alias("levels"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest up to 2,187 nodes under their common digest: a row for each block, itself a node with a rank and levels above."""
    digits = [F.pmod(F.floor(F.col("rank") / RUN**k), F.lit(RUN)).cast("int").alias(f"digit{k}") for k in range(LEVELS)]
    block = F.floor(F.col("rank") / RUN**LEVELS).alias("block")
    found = nodes.select("tree", "levels", block, *digits, "node").repartition("tree", "block")  # serves all groupings below
    for k in range(LEVELS):
        above = ["tree", "levels", "block", *[f"digit{i}" for i in range(k + 1, LEVELS)]]
        run = F.transform(F.array_sort(F.collect_list(F.struct(f"digit{k}", "node"))), lambda x: x["node"])
        found = found.groupBy(*above).agg(run.alias("run"))
        joined = F.array_join(F.transform("run", lambda x: x["digest"]), "")
        digest = F.when(F.col("levels") > k, F.sha2(joined, 256)).otherwise(F.col("run")[0]["digest"])  # a finished tree stays as it is
        found = found.select(*above, F.struct(digest.alias("digest"), "run").alias("node"))
    return found.select("tree", F.col("block").alias("rank"), F.greatest(F.col("levels") - LEVELS, F.lit(0)).alias("levels"), F.col("levels").alias("inner"), "node")


def _rolled_up(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of nodes, blocks of those blocks, and so on, until every tree is one block."""
    found = [materialize(_blocks(nodes))]
    while not found[-1].where("levels > 0").isEmpty():
        upper = found[-1].select("tree", "rank", "levels", F.struct("node.digest", F.col("rank").alias("item")).alias("node"))
        found.append(materialize(_blocks(upper)))
    return found


def _items(node: Column, path: Column, levels: Column, k: int = LEVELS) -> Column:
    """All items of a block, each with the digests beside its path: first those of its own run."""

    def below(x: Column, i: Column) -> Column:
        digests = F.transform(node["run"], lambda y: y["digest"])
        left, right = F.slice(digests, 1, i), F.slice(digests, i + 2, RUN)
        beside = F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))
        longer = F.when(levels >= k, F.concat(beside, path)).otherwise(path)
        return F.struct(x["item"].alias("item"), longer.alias("path")) if k == 1 else _items(x, longer, levels, k - 1)

    found = F.transform(node["run"], below)
    return found if k == 1 else F.flatten(found)


def _unrolled(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every item of the trees with its path to the root; ``tops`` has each tree's own path and what else its items get."""
    given, above = [c for c in tops.columns if c not in ("tree", "path")], tops.withColumn("rank", F.lit(0).cast("long"))
    for k, blocks in reversed(list(enumerate(layers))):
        found = blocks.join(above, ["tree", "rank"]).select("tree", *given, F.explode(_items(F.col("node"), F.col("path"), F.col("inner"))).alias("found"))
        above = found.select("tree", *given, "found.path", F.col("found.item").alias("rank" if k else "item"))
    return above


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Per leaf: its columns, the digests subroot (of its source) and root, and the path, from the leaf up.

    ``leaves`` has source, doc_id, leaf (from ``row_digest``) and columns to carry along.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")  # null before all others
    rows = materialize(leaves.select(tree, F.struct(F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("item")).alias("node")))
    sources = _rolled_up(_ranked(rows, "node.item.doc_id", "node.digest"))
    subroots = sources[-1].select(F.lit("").alias("tree"), F.struct("node.digest", F.struct(F.col("tree").alias("source"), "node.digest").alias("item")).alias("node"))
    dataset = _rolled_up(_ranked(subroots, "node.item.source"))
    beside = F.array().cast("array<struct<left: string, right: string>>")
    root = dataset[-1].select("tree", beside.alias("path"), F.col("node.digest").alias("root"))
    tops = _unrolled(dataset, root).select(F.col("item.source").alias("tree"), "path", F.col("item.digest").alias("subroot"), "root")
    return _unrolled(sources, tops).select("item.*", "subroot", "root", "path")
