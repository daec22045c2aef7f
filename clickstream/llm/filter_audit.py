"""How five text filters interact, for every order in which they could be applied.

Documents are counted by the set of filters that they fail, 32 sets at most.  All that happens in the 120 orders
follows from these counts: a document goes at the first filter of an order that it fails.

The orders are numbered as their letters sort, so all orders that begin alike lie in one interval.  A set of failed
filters is removed at a step exactly in those whose first filters up to that step are one of few beginnings.  Each
count is added where such an interval begins and taken away where it ends, and running sums over the 120 numbers then
give what every filter removes in every order.  The work after the first counts does not depend on the number of documents.

The filters, and what fails them: A, fewer than 100 words; B, distinct words under 80 percent of all words; C, more than 10 percent
capitals; D, one of the characters ``#$%&*|``; E, the text of a document with a smaller id.

A null text is empty.  Null ids come after all others, and documents that share the smallest id of a text are all first.  Labels
given twice count once, as 1 if any of them is 1.  Without documents there are no counts.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstream.workspace import materialize

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
MEASURES = ("documents", "good", "toxic")


def text_faults(text: Column) -> dict[str, Column]:
    """For each filter that looks at a text alone: whether the text fails it."""
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals.cast("long") > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_sets(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and set of failed filters: (part, failed, documents, good, toxic); failed has a bit for each filter."""
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, F.lit(1 << FILTERS.index(f))).otherwise(0) for f, fails in text_faults(F.col("text")).items()]
    part, number = F.coalesce(F.col("lang").cast("string"), F.lit("")), F.coalesce("doc_id", F.lit(2**63 - 1))
    rows = documents.select("doc_id", part.alias("part"), text.alias("text"), number.alias("number"))
    rows = materialize(rows.select("doc_id", "part", "number", F.unhex(F.sha2("text", 256)).alias("digest"), sum(bits[1:], bits[0]).alias("failed")))
    first = rows.groupBy("digest").agg(F.min("number").alias("number")).withColumn("is_first", F.lit(True))  # combined before the shuffle
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))])
    found = rows.join(first, ["digest", "number"], "left").join(marks, "doc_id", "left")
    failed = F.col("failed") + F.when(F.col("is_first"), 0).otherwise(1 << FILTERS.index("E"))
    sums = [F.sum(F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in MEASURES[1:]]
    return found.groupBy("part", failed.alias("failed")).agg(F.count("*").alias("documents"), *sums)


def removal_intervals(failed: int) -> list[tuple[int, int, int]]:
    """Intervals of orders in which a set of failed filters is removed: (step, first order, order after the last)."""
    places, found = range(len(FILTERS)), []
    for step in range(1, len(FILTERS) + 1):
        for start in permutations(places, step):
            if failed >> start[-1] & 1 and not any(failed >> p & 1 for p in start[:-1]):
                left, first = list(places), 0
                for k, p in enumerate(start):  # the factorial digits of the first order with this beginning
                    first += left.index(p) * factorial(len(FILTERS) - 1 - k)
                    left.remove(p)
                found.append((step, first, first + factorial(len(FILTERS) - step)))
    return found


def filter_audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what the step keeps, removes and costs.

    kept and removed count documents after and at this step; redundant ones fail its filter but were removed earlier;
    unique_fails fail no other filter.  good_lost and toxic_lost are removed documents that ``labels`` marks.  shapley is
    what the filter removes, summed over all orders.
    """
    spark, sets = documents.sparkSession, materialize(failed_sets(documents, labels))
    ends = [(failed, step, at, sign) for failed in range(2 ** len(FILTERS)) for step, first, end in removal_intervals(failed) for at, sign in ((first, 1), (end, -1))]
    ends = spark.createDataFrame(ends, "failed int, step int, number int, sign int")  # the same 2,000 rows or so for any input
    changes = sets.join(F.broadcast(ends), "failed").groupBy("part", "step", "number").agg(*[F.sum(F.col(m) * F.col("sign")).alias(m) for m in MEASURES])

    grid = [(number, order, k + 1, letter) for number, order in enumerate(ORDERS) for k, letter in enumerate(order)]
    grid = spark.createDataFrame(grid, "number int, filter_order string, step int, filter string")
    fails = lambda f, only=False: F.sum(F.when((F.col("failed") == 1 << f) if only else F.col("failed").bitwiseAND(1 << f) != 0, F.col("documents")).otherwise(0))
    totals = sets.groupBy("part").agg(F.sum("documents").alias("all"), F.array(*[F.struct(F.lit(f).alias("filter"), fails(k).alias("fail"), fails(k, True).alias("unique_fails")) for k, f in enumerate(FILTERS)]).alias("filters"))
    steps = totals.select("part", "all", F.inline("filters")).join(F.broadcast(grid), "filter")

    so_far = Window.partitionBy("part", "step").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("part", "number").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    removed = steps.join(changes, ["part", "step", "number"], "left").select("part", "filter_order", "step", "number", "filter", "all", "fail", "unique_fails", *[F.sum(F.coalesce(m, F.lit(0))).over(so_far).alias(m) for m in MEASURES])
    return removed.select(
        "part", "filter_order", "step",
        (F.col("all") - F.sum("documents").over(earlier)).alias("kept"), F.col("documents").alias("removed"),
        (F.col("fail") - F.col("documents")).alias("redundant"), "unique_fails",
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
