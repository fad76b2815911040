import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from tests.duckdb_compare import assert_same_rows, data_dir
from tests.test_forest import _c, _walk
from trailwatch.operators import distributions
from trailwatch.plans import model_review


def typical(values):
    """The smallest value that half of all rows don't exceed; NaN is the largest."""
    return sorted(values, key=lambda v: (v != v, v))[-(-len(values) // 2) - 1]


def test_typical_values_equal_sorting(spark, monkeypatch):
    monkeypatch.setattr(distributions, "RANGE_VALUES", 7)
    rng = random.Random(1)
    columns = [[rng.choice([0.0, -0.0, 1.0]) for _ in range(101)], [rng.random() for _ in range(101)],
               [rng.choice([float("nan"), None, 2.0]) for _ in range(101)], [5.0] * 101]
    got = distributions.typical_values(spark.createDataFrame(list(zip(*columns)), "a double, b double, c double, d double"), list("abcd"))
    want = [typical([float("nan") if v is None else v for v in c]) for c in columns]
    np.testing.assert_array_equal([got[c] for c in "abcd"], want)
    assert distributions.typical_values(spark.createDataFrame([], "a double"), ["a"]) == {}


def test_explanations_equal_a_plain_walk(spark):
    d = data_dir("sf0.001")
    got = model_review.explain_anomalies_by_feature(spark, d).toPandas()
    model = pd.read_parquet(f"{d}/forest_models.parquet").sort_values("trained_at").iloc[-1]
    nodes = pd.read_parquet(f"{d}/forest_nodes.parquet")
    nodes, features = nodes[nodes.model_id == model.model_id], list(model.features)
    events = pd.read_parquet(f"{d}/scored_events.parquet").set_index("row_id")
    usual = {f: typical(events[f].astype(float).tolist()) for f in features}
    anomalies = events[events.anomaly_score < 0]
    assert len(got) == len(features) * len(anomalies) and (got.groupby("row_id").is_main.sum() == 1).all()
    assert dict(zip(got.feature, got.typical_value)) == usual
    got = got.set_index(["row_id", "feature"])
    raw = lambda x: -(2 ** (-_walk(nodes, x) / _c(model.sample_size)))
    for row_id in anomalies.index[:6]:
        x = anomalies.loc[row_id, features].astype(float).to_numpy()
        own = [raw(np.where(np.arange(len(x)) == k, usual[f], x)) for k, f in enumerate(features)]
        main = next(k for k, s in enumerate(own) if s >= max(own) - 1e-9)
        for k, f in enumerate(features):
            r = got.loc[(row_id, f)]
            assert (r.raw_score, r.typical_score) == (pytest.approx(raw(x), rel=1e-12), pytest.approx(own[k], rel=1e-12))
            assert r.is_main == (k == main) and (x[k] != usual[f] or r.typical_score == r.raw_score)


@pytest.mark.parametrize("scale,values", [("sf0.001", 1_000_000), ("sf0.01", 300), ("odd", 5)])
def test_drift_matches_duckdb(spark, monkeypatch, scale, values):
    monkeypatch.setattr(distributions, "RANGE_VALUES", values)
    monkeypatch.setattr(distributions, "_STEP_VALUES", values)
    d = data_dir(scale)
    assert_same_rows(model_review.feature_drift_by_week(spark, d), d, model_review.FEATURE_DRIFT_BY_WEEK_SQL)


def test_drift_of_equal_and_separate_periods(spark):
    day, nan = lambda k: dt.date(2024, 1, 1) + dt.timedelta(7 * k), float("nan")
    rows = [(day(0), 1.0), (day(0), nan), (day(1), nan), (day(1), 1.0), (day(1), 1.0), (day(1), None), (day(2), 5.0), (day(3), nan)]
    got = distributions.drift_by_period(spark.createDataFrame(rows, "week date, x double"), "week", ["x"]).collect()
    assert {r.period: (r.events, r.earlier_events, r.distance) for r in got} == {day(1): (4, 2, 0.0), day(2): (1, 6, 0.5), day(3): (1, 7, pytest.approx(4 / 7))}
    assert distributions.drift_by_period(spark.createDataFrame([], "week date, x double"), "week", ["x"]).count() == 0
