"""Links within groups against comparing all pairs, with groups that are cut into blocks."""

import random

import numpy as np
import pyarrow as pa
import pytest

from clickstream.llm.components import connected_components, links_within_groups


def _near(numbers: pa.Array):
    """Numbers at most 3 apart are linked."""
    values = numbers.to_numpy()
    return lambda k: np.abs(values - values[k]) <= 3


def _components(edges, ids):
    found = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    return {i: found.get(i, i) for i in ids}


@pytest.mark.parametrize("spread", [2, 300, 900])  # all linked with the first, few, and many separate clusters
def test_blocks_miss_no_link(spark, spread):
    r = random.Random(spread)
    rows = [(g, 1000 * g + k, r.randrange(spread)) for g, size in ((1, 400), (2, 90), (3, 5), (4, 1)) for k in range(size)]
    rows += [(5, i, v) for _, i, v in rows[::7]]  # members of several groups
    expected = {i: i for _, i, _ in rows}
    for group in range(1, 6):
        own = sorted((v, i) for g, i, v in rows if g == group)
        for (v, i), (w, j) in zip(own, own[1:]):
            if w - v <= 3 and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = {k: low if c == high else c for k, c in expected.items()}
    edges = links_within_groups(spark.createDataFrame(rows, "group long, id long, number long"), "number", _near, block=50, rows_per_task=60)
    assert _components(edges, expected) == expected
