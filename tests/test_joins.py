from pyspark.sql import functions as F

from tests.duckdb_compare import plan_text
from trailwatch.operators import features
from trailwatch.operators.joins import attach_per_key, global_row_number


def _events(spark):
    # Made-up events where one user holds most of the rows.
    rows = [("hot", float(i % 7), "failed" if i % 5 == 0 else "success") for i in range(3000)]
    rows += [(f"u{i % 40}", float(i), "success") for i in range(400)]
    return spark.createDataFrame(rows, "user_id string, data_volume_mb double, status string")


def test_salted_join_matches_broadcast_join(spark):
    events = _events(spark)
    profiles = features.user_profiles(events)
    broadcast = attach_per_key(events, profiles, ["user_id"])
    salted = attach_per_key(events, profiles, ["user_id"], max_broadcast_rows=0, salt_ways=16)
    assert "_salt" in plan_text(salted, "extended")
    assert sorted(broadcast.collect()) == sorted(salted.collect())
    assert salted.count() == events.count()


def test_salted_inner_join_drops_unmatched(spark):
    events = _events(spark)
    keys = spark.createDataFrame([("hot", 1), ("u1", 2)], "user_id string, tag int")
    salted = attach_per_key(events, keys, ["user_id"], how="inner", max_broadcast_rows=0, salt_ways=8)
    assert salted.count() == events.filter(F.col("user_id").isin("hot", "u1")).count()


def test_profile_paths_agree(spark):
    events = _events(spark)
    bounded = features.add_user_profiles(events, max_users=100)
    checked = features.add_user_profiles(events)
    assert sorted(bounded.collect()) == sorted(checked.collect())


def test_global_row_number_with_heavy_ties(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(5000)], "k long, s double")
    out = global_row_number(df, [F.asc("s"), F.asc("k")], "n", partitions=7).toPandas()
    assert sorted(out.n) == list(range(1, 5001))
    expected = sorted(range(5000), key=lambda k: (k % 3, k))
    assert out.sort_values("n").k.tolist() == expected


def test_package_shipping_is_idempotent(spark):
    from trailwatch.session import ship_package
    ship_package(spark)
    ship_package(spark)
    assert spark.range(3).count() == 3
