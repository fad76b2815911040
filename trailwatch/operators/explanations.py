"""Why the forest finds an event anomalous: what its score would be with one feature changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trailwatch.operators.forest import Forest, forest_arrays, mean_path_lengths, raw_score_from_path
from trailwatch.session import ship_package

# Scores closer than this are equal.
_EQUAL = 1e-9


def explain_by_feature(events: DataFrame, forest: Forest, typical: dict[str, float], id_column: str = "row_id") -> DataFrame:
    """Score each event again with one feature at a time at its typical value.

    One row per event and feature of the model: ``raw_score`` of the event as it is,
    ``typical_value``, ``typical_score`` with that value, and ``is_main`` for the feature whose
    typical value raises the score most (the first in the model's order if several do). All
    variants are scored in one pass over the events; a feature that already has its typical value
    isn't scored again."""
    ship_package(events.sparkSession)
    arrays, usual = forest_arrays(forest), np.array([typical[f] for f in forest.features])

    @pandas_udf("struct<raw double, scores array<double>, main int>")
    def variants(*series: pd.Series) -> pd.DataFrame:
        x = np.column_stack([s.to_numpy(dtype="float64", na_value=np.nan) for s in series])
        score = lambda rows: raw_score_from_path(mean_path_lengths(rows, arrays), arrays["norm"])
        raw = score(x)
        scores = np.repeat(raw[:, None], len(usual), axis=1)
        for k, value in enumerate(usual):
            other = np.flatnonzero(~((x[:, k] == value) | (np.isnan(x[:, k]) & np.isnan(value))))
            if len(other):
                changed = x[other]
                changed[:, k] = value
                scores[other, k] = score(changed)
        main = np.argmax(scores >= scores.max(axis=1, keepdims=True) - _EQUAL, axis=1)
        return pd.DataFrame({"raw": raw, "scores": list(scores), "main": main.astype("int32")})

    found = events.select(id_column, variants(*[F.col(f).cast("double") for f in forest.features]).alias("found"))
    rows = found.select(id_column, "found.raw", "found.main", F.posexplode("found.scores").alias("place", "typical_score"))
    at_place = lambda values, kind: F.array(*[F.lit(v).cast(kind) for v in values])[F.col("place")]
    return rows.select(id_column, at_place(forest.features, "string").alias("feature"), F.col("raw").alias("raw_score"),
                       at_place(usual.tolist(), "double").alias("typical_value"), "typical_score", (F.col("place") == F.col("main")).alias("is_main"))
