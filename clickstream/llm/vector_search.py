"""Approximate nearest neighbours through an inverted multi-index.

The two halves of a vector are quantised separately, each to its nearest of up to 64 centroids, so a vector lies in one
of up to 4,096 cells.  A query visits cells in the order of its summed distance to both centroids, taken from a
heap, until the cells seen hold a given share of all vectors.  Their vectors are then ranked by exact distance.

The share is calibrated: on the bounded sample that the centroids come from, it is what finds the wanted part of the
true neighbours.  Clustered data need a few cells; vectors without structure need a large part of the index.

Equal vectors are one entry with their smallest ids, so copies of one vector cost no more than a single one.  Cells are
packed into groups of bounded size, large cells into several.  Queries are packed by their own cells in the same way, so
those in a block look at much the same groups, and a group goes only to the blocks that ask for it.

Vectors that are null or zero, hold null or non-finite components, or differ in length from the most common one take no
part.  An id that several rows share is searched for, and found, with the vector of each of them, but is never its own neighbour.  Repeated rows count once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstream.workspace import materialize

SAMPLE_ROWS = 20_000
GROUP_ROWS = 8_000
QUERY_BLOCK = 2_000
#: Error of fast distances, as a share of the largest squared length.
ROUNDING = 1e-12


def is_searchable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(-1, length)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances, fast but not exact."""
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ y.T + (y**2).sum(1), 0)


@dataclass(frozen=True)
class MultiIndex:
    centroids: tuple[np.ndarray, np.ndarray]
    share: float

    @property
    def length(self) -> int:
        return sum(c.shape[1] for c in self.centroids)

    def halves(self, x: np.ndarray) -> list[np.ndarray]:
        """Squared distances of each half to its centroids."""
        middle = self.centroids[0].shape[1]
        return [_distances(part, c) for part, c in zip((x[:, :middle], x[:, middle:]), self.centroids, strict=True)]

    def cells(self, x: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(1) for d in self.halves(x))
        return first * len(self.centroids[1]) + second

    def visited(self, first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> Iterator[int]:
        """Cells with vectors, nearest first, for one query's distances to the centroids of both halves."""
        order, other = np.argsort(first), np.argsort(second)
        a, b = first[order].tolist(), second[other].tolist()
        heap, reached = [(a[0] + b[0], 0, 0)], [0] * len(a)
        while heap:
            _, i, j = heapq.heappop(heap)
            cell = int(order[i]) * len(b) + int(other[j])
            if sizes[cell]:
                yield cell
            reached[i] = j + 1
            if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if i + 1 < len(a) and reached[i + 1] == j:
                heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))


def fit_multi_index(sample: np.ndarray, recall: float, neighbours: int, centroids: int = 64) -> MultiIndex:
    """Centroids by k-means on each half, and the share of the index to visit for the wanted recall."""
    random, middle = np.random.default_rng(2), sample.shape[1] // 2
    found = []
    for part in (sample[:, :middle], sample[:, middle:]):
        centres = np.unique(part[random.permutation(len(part))[:centroids]], axis=0)
        for _ in range(10):
            nearest = _distances(part, centres).argmin(1)
            sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
            np.add.at(sums, nearest, part)
            centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        found.append(centres)
    index = MultiIndex((found[0], found[1]), 1.0)
    queries = random.permutation(len(sample))[:200]
    distances, cells = _distances(sample[queries], sample), index.cells(sample)
    sizes, needed = np.bincount(cells, minlength=len(found[0]) * len(found[1])), []
    for first, second, near in zip(*index.halves(sample[queries]), distances, strict=True):
        order = np.fromiter(index.visited(first, second, sizes), np.int64)
        seen = np.zeros(len(sizes))
        seen[order] = np.cumsum(sizes[order])
        for own in np.sort(near)[1 : neighbours + 1]:  # of neighbours at one distance, any can have the smallest id
            needed.append(seen[cells[np.abs(near - own) <= ROUNDING * near.max()]].max())
    return MultiIndex(index.centroids, float(np.quantile(needed, recall)) / len(sample) if needed else 1.0)


@dataclass(frozen=True)
class Packing:
    """Cells in groups of bounded size: small cells share a group, and a large one is cut into several."""

    first: np.ndarray
    parts: np.ndarray

    @staticmethod
    def of(sizes: np.ndarray, rows: int) -> Packing:
        parts = np.maximum(-(-sizes // rows), 1)
        first = np.where(parts > 1, 0, np.cumsum(np.where(parts > 1, 0, sizes)) // rows)
        first[parts > 1] = first.max() + 1 + np.cumsum(parts[parts > 1]) - parts[parts > 1]
        return Packing(first, parts)

    def group(self, cell: Column, vector: Column) -> Column:
        @F.arrow_udf("int")
        def group_of(cell: pa.Array, key: pa.Array) -> pa.Array:
            cell = cell.to_numpy()
            return pa.array(self.first[cell] + key.to_numpy() % self.parts[cell], pa.int32())

        return group_of(cell, F.pmod(F.xxhash64(vector), F.lit(1 << 30)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 10, recall: float = 0.95) -> DataFrame:
    """For each query its nearest other vectors: (query_id, rank, vec_id, score), score being the Euclidean distance.

    ``vectors`` has vec_id and embedding; ``is_query`` marks the rows to search for.  Ties go to the smaller
    vec_id.  Without searchable vectors the result is empty.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    kind = "array<float>" if vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType()) else "array<double>"
    valid = vectors.select("vec_id", F.col("embedding").cast(kind).alias("embedding"), is_query.alias("is_query")).where(is_searchable(F.col("embedding")) & F.col("vec_id").isNotNull())
    common = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    valid = valid.where(F.size("embedding") == common["n"])
    sampled = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"].combine_chunks()
    index = fit_multi_index(_matrix(sampled, common["n"]), recall, neighbours)

    place = Window.partitionBy("embedding").orderBy("vec_id")
    first = valid.withColumn("place", F.dense_rank().over(place)).where(F.col("place") <= neighbours + 1)

    @F.arrow_udf("int")
    def cell_of(embedding: pa.Array) -> pa.Array:
        return pa.array(index.cells(_matrix(embedding, index.length)), pa.int32())

    distinct = first.groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    entries = materialize(distinct.withColumn("cell", cell_of("embedding")))
    asked = materialize(valid.where("is_query").select("embedding").distinct().withColumn("cell", cell_of("embedding")))

    def cell_sizes(rows: DataFrame) -> np.ndarray:
        sizes = np.zeros(len(index.centroids[0]) * len(index.centroids[1]), np.int64)
        for row in rows.groupBy("cell").count().collect():  # at most 4,096 rows
            sizes[row["cell"]] = row["count"]
        return sizes

    sizes = cell_sizes(entries)
    groups, blocks = Packing.of(sizes, GROUP_ROWS), Packing.of(cell_sizes(asked), QUERY_BLOCK)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each query and group that it needs: the cells to look at."""
        for batch in batches:
            rows, parts, cells = [], [], []
            for k, (a, b) in enumerate(zip(*index.halves(_matrix(batch["embedding"], index.length)), strict=True)):
                seen, wanted = 0, {}
                for cell in index.visited(a, b, sizes):
                    for part in range(groups.first[cell], groups.first[cell] + groups.parts[cell]):
                        wanted.setdefault(part, []).append(cell)
                    seen += sizes[cell]
                    if seen >= index.share * sizes.sum() and seen > neighbours:
                        break
                rows += [k] * len(wanted)
                parts += wanted
                cells += wanted.values()
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.record_batch([taken["embedding"], taken["block"], pa.array(parts, pa.int32()), pa.array(cells, pa.list_(pa.int32()))], ["embedding", "block", "part", "cells"])

    asked = asked.select("embedding", blocks.group(F.col("cell"), F.col("embedding")).alias("block"))
    visits = materialize(asked.mapInArrow(visit, f"embedding {kind}, block int, part int, cells array<int>"))
    shelves = entries.select("embedding", "ids", "cell", groups.group(F.col("cell"), F.col("embedding")).alias("part"))
    shelves = shelves.join(visits.select("part", F.col("block").alias("asked_by")).distinct(), "part")

    def rank(queries: pa.Table, entries: pa.Table) -> pa.Table:
        queries, entries = queries.combine_chunks(), entries.combine_chunks()
        found: list[tuple[int, int, float]] = []
        if len(queries) and len(entries):
            x, y = (_matrix(t["embedding"].combine_chunks(), index.length) for t in (queries, entries))
            ids = entries["ids"].combine_chunks().flatten().to_numpy()[np.cumsum([0, *pc.list_value_length(entries["ids"]).to_pylist()[:-1]])]
            rounding = ROUNDING * max((x**2).sum(1).max(), (y**2).sum(1).max())
            cells, numbers = np.unique(entries["cell"].to_numpy(), return_inverse=True)
            for start in range(0, len(x), 256):
                near = _distances(x[start : start + 256], y)
                for k, wanted in enumerate(queries["cells"][start : start + 256].to_pylist()):
                    near[k, ~np.isin(cells, wanted)[numbers]] = np.inf
                last = np.partition(near, min(neighbours, len(y) - 1), 1)[:, min(neighbours, len(y) - 1)]
                for k, boundary in enumerate(last):  # everything within rounding of the boundary is measured exactly
                    close = np.flatnonzero(near[k] <= boundary + rounding) if boundary < np.inf else np.flatnonzero(near[k] < np.inf)
                    exact = np.sqrt(((x[start + k] - y[close]) ** 2).sum(1))
                    best = np.lexsort((ids[close], exact))[: neighbours + 1]
                    found += zip([start + k] * len(best), close[best].tolist(), exact[best].tolist(), strict=True)
        rows, at, score = zip(*found, strict=True) if found else ((), (), ())
        taken = queries["embedding"].take(pa.array(rows, pa.int64())), entries["ids"].take(pa.array(at, pa.int64()))
        return pa.table({"embedding": taken[0], "ids": taken[1].cast(pa.list_(pa.int64())), "score": pa.array(score, pa.float64())})

    ranked = visits.groupBy("part", "block").cogroup(shelves.groupBy("part", "asked_by")).applyInArrow(rank, f"embedding {kind}, ids array<long>, score double")
    nearest = Window.partitionBy("embedding").orderBy("score", F.col("ids")[0])
    ranked = ranked.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours + 1)
    hits = ranked.groupBy("embedding").agg(F.array_sort(F.collect_list(F.struct("score", "ids"))).alias("hits"))
    listed = F.slice(F.array_sort(F.flatten(F.transform("hits", lambda h: F.transform(h["ids"], lambda i: F.struct(h["score"].alias("score"), i.alias("vec_id")))))), 1, neighbours + 1)
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, neighbours)
    answers = valid.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding").distinct().join(hits.select("embedding", listed.alias("hits")), "embedding")
    return answers.select("query_id", F.posexplode(others).alias("rank", "hit")).select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")
