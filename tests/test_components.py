from __future__ import annotations

from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from stockval.operators.components import connected_components
from tests.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("links_per_task", [200, 10**6])
def test_finds_components_of_long_path_star_and_pairs(spark, links_per_task):
    ids = Random(0).sample(range(-(10**15), 10**15), 1600)
    path = ids[:1000]
    star = sorted(ids[1000:1500])
    pairs = list(zip(ids[1500::2], ids[1501::2]))
    edges = [*pairwise(path), *((star[-1], node) for node in star), *pairs, *pairs]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["one", "other"]))
    expected = [
        (n, min(component))
        for component in (path, star, *pairs)
        for n in sorted(component)[1:]
    ]
    assert_same_rows(
        collect_rows(connected_components(edges_df, links_per_task)), expected
    )
