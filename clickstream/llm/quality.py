"""Text quality by pairwise ranking.

A Bradley-Terry model gives every document a strength, linear in a few dense features of its text.  It is
trained on preference pairs, one accepted and one rejected document each, by the logistic loss of the
difference between their strengths.  A quantile of the strengths, at the share of rejected documents, then
splits good from poor text.

Training uses every labelled document: pairs are formed within groups, and only sums over them reach the driver.
Scoring is a column expression over whole texts, without a shuffle.  Null and empty texts are scored like any other, from
features that are all zero.  Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.llm.textbytes import per_text, prefix_hashes, span_hashes, text_blocks, word_spans

#: A score of at least this marks good text; it corresponds to the chosen quantile of strengths.
GOOD_SCORE = 0.7

_CLASSES = np.zeros(256, np.uint8)
for _number, _members in enumerate((range(65, 91), range(97, 123), range(48, 58), b".,;:'\"-()", b"!?", b" ", b"\t\r\n\v\f", range(128, 256)), 1):
    _CLASSES[list(_members)] = _number
_N_CLASSES = 9  # class 0: other symbols and control characters
_N_FEATURES = _N_CLASSES + 6


def quality_features(texts: pa.Array) -> np.ndarray:
    """One row of dense features for each text: character classes, word lengths and repetition."""
    rows = [np.zeros((0, _N_FEATURES), np.float32)]
    for _, data, offsets in text_blocks(texts):
        classes, n_bytes = _CLASSES[data], np.maximum(np.diff(offsets), 1)
        shares = [per_text(classes == k, offsets) / n_bytes for k in range(_N_CLASSES)]
        starts, ends, words = word_spans(data, offsets)
        hashes = span_hashes(prefix_hashes(data), starts, ends)
        n_words = np.maximum(np.diff(words), 1)
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(words[:-1], words[1:], strict=True)])
        repeated = np.zeros(len(hashes), bool)
        repeated[1:] = hashes[1:] == hashes[:-1]
        odd_end = np.isin(classes[ends - 1], (0, 5))
        rows.append(np.column_stack([
            *shares,
            np.sqrt(shares[0]),
            np.log1p(per_text(ends - starts, words) / n_words),
            distinct / n_words / np.maximum(n_words, 200) ** -0.15 / 200**0.15,  # long texts repeat more words
            per_text(repeated, words) / n_words,
            per_text(odd_end, words) / n_words,
            np.log1p(np.diff(words)) / 10,
        ]).astype(np.float32))
    return np.concatenate(rows)


def feature_column(extract, text: Column) -> Column:
    """The features that ``extract`` finds in each whole text, as an array column."""

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        values = extract(texts)
        return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float32()))

    return features(text)


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) @ self.weights

    def strength_column(self, features: Column) -> Column:
        @F.arrow_udf("double")
        def strengths(rows: pa.Array) -> pa.Array:
            return pa.array(self.strength(rows.flatten().to_numpy().reshape(len(rows), -1)))

        return strengths(features)

    def score(self, text: Column) -> Column:
        """Quality between 0 and 1 of each whole text; from ``GOOD_SCORE`` on it is good."""

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            above = (self.strength(quality_features(texts)) - self.threshold) / self.spread
            return pa.array(1 / (1 + np.exp(-np.clip(above + np.log(GOOD_SCORE / (1 - GOOD_SCORE)), -500, 500))))

        return scores(text)


def pair_groups(rows: DataFrame, compared: int = 64, group_size: int = 4096) -> DataFrame:
    """Deal all rows out to groups of ``good`` and ``poor`` features, to be compared with each other.

    Each row of the larger class meets about ``compared`` of the smaller one.  If that one is rare, its rows are copied
    to several groups, so that no group has much more than ``group_size`` rows.
    """
    counts = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    rare = counts.get(True, 0) < counts.get(False, 0)
    n_groups = max(1, counts.get(rare, 0) // compared)
    parts = -(-counts.get(not rare, 0) // (n_groups * group_size)) or 1
    number = lambda name, n: F.pmod(F.xxhash64(F.lit(name), "doc_id"), F.lit(n)).cast("int")
    places = F.when(F.col("good") == rare, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(number("part", parts)))
    side = lambda kind: F.sort_array(F.collect_list(F.when(kind, F.col("features"))))
    dealt = rows.select("good", "features", number("group", n_groups).alias("group"), F.explode(places).alias("part"))
    groups = dealt.groupBy("group", "part").agg(side(F.col("good")).alias("good"), side(~F.col("good")).alias("poor"))
    return groups.coalesce(-(-n_groups * parts // 8))


def _pair_sums(groups: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Over all pairs of a good and a poor row in one group: their number, and slope and curvature of the logistic loss."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + len(weights) * (1 + len(weights)))
        for batch in batches:
            for group in batch.to_pylist():
                x, y = (np.array(group[kind], float).reshape(-1, len(weights)) for kind in ("good", "poor"))
                lost = 1 / (1 + np.exp(np.clip((x @ weights)[:, None] - y @ weights, -500, 500)))
                curve = lost * (1 - lost)
                mixed = x.T @ curve @ y
                bend = (x.T * curve.sum(1)) @ x + (y.T * curve.sum(0)) @ y - mixed - mixed.T
                total += np.concatenate([[lost.size], lost.sum(1) @ x - lost.sum(0) @ y, bend.ravel()])
        yield pa.RecordBatch.from_pydict({"sums": [total.tolist()]})

    total = np.sum([r["sums"] for r in groups.mapInArrow(sums, "sums array<double>").collect()], axis=0)
    return total[0], total[1 : 1 + len(weights)], total[1 + len(weights) :].reshape(len(weights), -1)


def fit_pairwise(rows: DataFrame, ridge: float = 1e-3) -> QualityModel:
    """Fit the ranking on all ``rows`` (doc_id, good, features); without both kinds, everything is good.

    Only sums over the rows reach the driver.  The threshold is a quantile of all strengths, to 1/100000 of the rows.
    """
    each = [F.get("features", F.lit(k)) for k in range(_N_FEATURES)]
    stats = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    n_good, n_poor = stats[:2]
    if not n_good or not n_poor:
        return QualityModel(np.zeros(_N_FEATURES), np.zeros(_N_FEATURES), -1.0, 1.0)
    centre, scale = np.array(stats[2:], float).reshape(2, -1) + [[0.0], [1e-3]]
    groups, w = pair_groups(rows).persist(), np.zeros(_N_FEATURES)
    for _ in range(25):  # Newton steps on standardized features
        pairs, slope, curve = _pair_sums(groups, w / scale)
        step = np.linalg.solve(curve / pairs / np.outer(scale, scale) + ridge * np.eye(len(w)), slope / pairs / scale - ridge * w)
        w += step
        if np.abs(step).max() < 1e-7:
            break
    groups.unpersist()
    # Rounding drops what depends on the order of summation.
    model = QualityModel(centre, np.round(w, 6) / scale, 0.0, 1.0)
    strengths = rows.select(model.strength_column(F.col("features")).alias("strength"))
    last_poor, spread = strengths.agg(F.percentile_approx("strength", n_poor / (n_good + n_poor), 100_000), F.stddev_pop("strength")).first()
    first_good = strengths.where(F.col("strength") > last_poor).agg(F.min("strength")).first()[0]
    return replace(model, threshold=(last_poor + (last_poor if first_good is None else first_good)) / 2, spread=spread / 6 + 1e-9)


def train_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on all labelled documents.

    ``documents`` has doc_id and text, ``labels`` has doc_id and quality (1 good, 0 poor; null is left out).
    """
    known = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    # The features are much smaller than the texts, so they are made before the join.
    found = documents.select("doc_id", feature_column(quality_features, F.col("text")).alias("features"))
    rows = found.join(known, "doc_id").persist()
    try:
        return fit_pairwise(rows)
    finally:
        rows.unpersist()
