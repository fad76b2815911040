import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from trailwatch.operators.quantiles import interpolated_quantiles, values_at_ranks


def _c(m):
    return 0.0 if m <= 1 else 1.0 if m == 2 else 2 * (math.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m


def _walk(nodes: pd.DataFrame, x: np.ndarray) -> float:
    table = {(r.tree, r.node): r for r in nodes.itertuples()}
    hs = []
    for t in sorted(nodes.tree.unique()):
        n = 1
        while True:
            r = table[(t, n)]
            if pd.isna(r.feature):
                hs.append(r.depth + _c(r.size))
                break
            n = 2 * n if x[int(r.feature)] <= r.threshold else 2 * n + 1
    return sum(hs) / len(hs)


@pytest.mark.parametrize("max_collect", [1_000_000, 50])
def test_exact_quantiles(spark, max_collect):
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), rng.uniform(-5, 5, 1000)])
    df = spark.createDataFrame([(float(v),) for v in vals], "raw_score double")
    qs = [0.0, 0.01, 0.08, 0.5, 0.99, 1.0]
    got = interpolated_quantiles(df, "raw_score", qs, max_collect=max_collect)
    assert got == pytest.approx(list(np.quantile(vals, qs)), rel=1e-12, abs=1e-12)
    ranks = values_at_ranks(df, "raw_score", [0, 1234, 4499], max_collect=max_collect)
    s = np.sort(vals)
    assert ranks == {0: s[0], 1234: s[1234], 4499: s[4499]}
