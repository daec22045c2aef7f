"""Connected components, and links within groups of any size, as Spark jobs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that has an edge: (id, component).

    ``edges`` has two long columns, a and b.  Alternating stars: each id hands its larger neighbours to the smallest
    one it knows, then its smaller neighbours too, until every component is one star.  The steps use partial
    aggregates and joins, so an id with very many neighbours is never gathered in one task.  Edges with a null are ignored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        handed = stars.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(least.select("a", F.col("m").alias("b")).union(handed).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def spanning_edges(links: Callable[[int], np.ndarray], ids: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect whatever ``links`` connects: breadth first, each row compared once.

    ``links(k)`` tells for every row of the group whether it is linked with row k.
    """
    edges, free = [], np.ones(len(ids), bool)
    for seed in range(len(ids)):
        if not free[seed]:
            continue
        free[seed], queue = False, [seed]
        while queue:
            found = np.flatnonzero(links(queue.pop()) & free)
            free[found] = False
            edges.extend((int(ids[seed]), int(ids[k])) for k in found)
            queue.extend(found.tolist())
            if not free.any():
                return edges
    return edges


def _tasks(rows: DataFrame, payload: str, parts: int, work: Callable[[pa.Array, np.ndarray, np.ndarray], list[tuple[int, int]]]) -> DataFrame:
    """Edges (a, b) from ``work`` on each part of ``rows`` (part, id, is_first, payload); small parts share a task.

    ``work`` gets the part's payloads, ids and is_first marks, in order of the ids.
    """

    def connect(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        part, ids, is_first = (table[c].to_numpy() for c in ("part", "id", "is_first"))
        order = np.lexsort((ids, part))
        cuts = np.flatnonzero(np.diff(part[order], prepend=~part[order[:1]])).tolist() + [len(order)]
        edges = []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end - start > 1:
                own = order[start:end]
                edges += work(table[payload].take(pa.array(own)).combine_chunks(), ids[own], is_first[own])
        a, b = zip(*edges, strict=True) if edges else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    task = F.pmod("part", F.lit(max(1, parts))).alias("task")
    return rows.select(task, "part", "id", "is_first", payload).groupBy("task").applyInArrow(connect, "a long, b long")


def _with_group(members: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of ``groups`` to their members.  Each group has 64 copies for as many shares of its ids, so that no task gets a whole group."""
    share = F.pmod(F.xxhash64("id"), F.lit(64)).cast("int")
    copies = groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("share"))
    return members.withColumn("share", share).join(copies, ["group", "share"], how).drop("share")


def links_within_groups(members: DataFrame, payload: str, linker: Callable[[pa.Array], Callable[[int], np.ndarray]], size_of: DataFrame | None = None, block: int = 2_000, rows_per_task: int = 4_000, first: int = 8) -> DataFrame:
    """Edges (a, b) that connect the linked members of each group.

    ``members`` has group, id and the payload to compare.  Small groups share tasks.  A group of more than ``block``
    members is cut into blocks by a hash of the id, so no task holds more than a bounded number of rows:

    1. Every block is compared with the first few members of its group.  Those linked with the very first one, and all
       members linked with any of these, are one component.
    2. The other members are compared with every block of the group.  So the work grows with the group's size times the number of
       members outside of that component, which for many copies of one text is small.  No link between two components is missed.

    Only connecting edges leave a task.  ``size_of`` is a narrower table with a row for each member's group, where counting
    ``members`` would be costly.
    """
    size_of = members.select("group") if size_of is None else size_of
    total, sizes = size_of.count(), size_of.groupBy("group").count()
    large = materialize(sizes.where(F.col("count") > block).select("group", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    nothing = F.lit(False).alias("is_first")
    whole = lambda rows: _tasks(rows.select(F.xxhash64("group").alias("part"), "id", nothing, payload), payload, total // rows_per_task, lambda p, ids, _: spanning_edges(linker(p), ids))
    if large.isEmpty():
        return whole(members)

    members = materialize(_with_group(members.select("group", "id", payload), large, "left"))
    cut = members.where("blocks is not null").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))

    def to_every_block(rows: DataFrame) -> DataFrame:
        return rows.withColumn("own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    earliest = cut.groupBy("group", "own").agg(F.slice(F.array_sort(F.collect_list("id")), 1, first).alias("ids"))
    earliest = earliest.groupBy("group").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, first).alias("ids"))
    cut = _with_group(cut, earliest.select("group", F.col("ids")[0].alias("head")))
    heads = cut.join(earliest.select("group", F.explode("ids").alias("id")), ["group", "id"], "left_semi")
    part = F.xxhash64("group", "own").alias("part")
    with_heads = to_every_block(heads).select(part, "id", F.lit(True).alias("is_first"), payload).union(cut.select(part, "id", nothing, payload))

    def to_heads(payloads: pa.Array, ids: np.ndarray, is_first: np.ndarray) -> list[tuple[int, int]]:
        links, heads = linker(payloads), np.flatnonzero(is_first)
        linked = links(heads[0])
        for k in heads[1:]:
            if linked[k] and not linked.all():
                linked = linked | links(k)
        return [(int(i), int(ids[heads[0]])) for i in np.unique(ids[linked])]

    joined = materialize(_tasks(with_heads, payload, total // rows_per_task, to_heads))
    others = cut.join(joined.select(F.col("a").alias("id"), F.col("b").alias("head")).distinct(), ["id", "head"], "left_anti")
    # The others of a group are cut into parts too, and each part meets each block.
    counts = others.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    others = materialize(_with_group(others, counts).withColumn("of", F.pmod(F.xxhash64(F.lit("part"), "id"), F.col("parts")).cast("int")))
    part = F.xxhash64("group", "own", "of").alias("part")
    meeting = to_every_block(others).select(part, "id", F.lit(True).alias("is_first"), payload)
    asked = _with_group(cut, counts).withColumn("of", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    meeting = meeting.union(asked.select(part, "id", nothing, payload))
    compared = _tasks(meeting, payload, total // rows_per_task, lambda p, ids, _: spanning_edges(linker(p), ids))
    return whole(members.where("blocks is null")).union(joined).union(compared)
