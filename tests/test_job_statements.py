"""Jobs that write tables or run streams, compared with DuckDB statements of their
final tables."""

import pytest

from tests.duckdb_compare import assert_same_rows, data_dir
from trailwatch.plans import activity, merge


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_event_times_matches_duckdb(spark, scale):
    d = data_dir(scale)
    assert_same_rows(activity.parse_event_times(spark, d), d, activity.PARSE_EVENT_TIMES_SQL)
