"""Anomalous events and accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailwatch.functions.grading import severity
from trailwatch.operators.analytics import only_anomalies
from trailwatch.operators.components import connected_components
from trailwatch.operators.features import EXACT_SUM
from trailwatch.operators.histories import UNKNOWN, slots_in_sessions, time_slot
from trailwatch.operators.joins import attach_per_key
from trailwatch.operators.lineage import materialize

# Values that stand for a missing user or address, so they link nothing.
NOBODY = (UNKNOWN, "unknown_user")


def events_with_cases(scored: DataFrame, within_hours: int = 6) -> DataFrame:
    """The anomalous events, each with the ``case_id`` of its case: the smallest ``row_id`` in it.

    Two events belong together if one user or one address has both within ``within_hours``, and so do
    events joined by a chain of such pairs. Pairs aren't formed: the events of a user, and of an address,
    are cut into runs at longer pauses, and each event then links one run of each kind."""
    events = only_anomalies(scored).withColumn("slot", time_slot(60 * within_hours))
    for key, run in (("user_id", "user_run"), ("ip_address", "address_run")):
        known = events.where(F.col("timestamp").isNotNull() & ~F.col(key).isin(*NOBODY))
        slots = slots_in_sessions(known, 60 * within_hours, F.min("row_id").alias("first"), key=key)
        slots = slots.select(key, "slot", F.min("first").over(Window.partitionBy(key, "session")).alias(run))
        events = attach_per_key(events, slots, [key, "slot"])
    events = materialize(events.withColumn("node", F.coalesce("user_run", "address_run", "row_id")), "anomalies_in_runs")
    components = connected_components(events.select("user_run", "address_run").dropna())
    cases = attach_per_key(events, components, ["node"]).withColumn("case_id", F.coalesce("component", "node"))
    return cases.select("case_id", *scored.columns)


def summarize_cases(events: DataFrame) -> DataFrame:
    """One row per case: its size, users, addresses, time span, worst score and volume."""
    cases = events.groupBy("case_id").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users"), F.count_distinct("ip_address").alias("addresses"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.min("anomaly_score").alias("worst_score"),
        F.coalesce(F.sum(F.col("data_volume_mb").try_cast(EXACT_SUM)).cast("double"), F.lit(0.0)).alias("volume_mb"))
    return cases.select("case_id", "events", "users", "addresses", "first_seen", "last_seen", "worst_score",
                        severity(F.col("worst_score")).alias("severity"), "volume_mb")


def lockstep_accounts(clean: DataFrame, least_shared: int = 10, slot_minutes: int = 10) -> DataFrame:
    """Groups of accounts that act from the same addresses at the same times.

    An account's traces are its pairs of address and time slot. Two accounts are in lockstep if they
    share ``least_shared`` traces or more and these are at least half of those that either has; a group is
    what such pairs connect. Returns each account of a group, the group's smallest ``user_id`` and size,
    and the account's number of traces.

    No pair is missed, and few others are compared. Accounts with equal traces count as one until the
    end. Of the rest, two in lockstep must share one of their rarest traces: with ``s`` traces that others
    have too, of which ``k`` must be shared, one of the ``s - k + 1`` rarest. So a busy address matters
    only to accounts that have nothing else. How many of these two accounts share bounds what they can
    share in all; only pairs within reach of the limit have all their traces compared."""
    trace = ["ip_address", "slot"]
    known = clean.where((F.col("user_id") != UNKNOWN) & (F.col("ip_address") != UNKNOWN))
    traces = materialize(known.select("user_id", "ip_address", time_slot(slot_minutes).alias("slot")).distinct(), "account_traces")
    digest = lambda salt: F.sum(F.xxhash64(F.lit(salt), *trace).cast("decimal(38,0)"))
    accounts = traces.groupBy("user_id").agg(F.count("*").alias("traces"), digest(1).alias("d1"), digest(2).alias("d2")).where(F.col("traces") >= least_shared)
    equal = Window.partitionBy("traces", "d1", "d2")
    accounts = materialize(accounts.select("user_id", "traces", F.min("user_id").over(equal).alias("like")), "accounts")

    distinct = attach_per_key(traces, accounts.where("user_id = like").select("user_id", "traces"), ["user_id"], "inner")
    shared = attach_per_key(distinct, distinct.groupBy(*trace).agg(F.count("*").alias("holders")).where("holders > 1"), trace, "inner")
    by_rarity = Window.partitionBy("user_id").orderBy("holders", *trace)
    shared = shared.withColumns({"place": F.row_number().over(by_rarity), "size": F.count("*").over(Window.partitionBy("user_id"))})
    shared = materialize(shared.withColumn("left", F.col("size") - F.col("place") + 1), "shared_traces")
    needed = F.greatest(F.lit(least_shared), F.ceil(F.col("traces") / 2))
    rarest = shared.withColumn("needed", needed).where("left >= needed")
    one, two = (rarest.select(*trace, *(F.col(c).alias(f"{c}_{k}") for c in ("user_id", "traces", "left", "needed"))) for k in (1, 2))
    enough = lambda n: (n >= least_shared) & (3 * n >= F.col("traces_1") + F.col("traces_2"))
    met = one.join(two, trace).where(F.col("user_id_1") < F.col("user_id_2")).groupBy("user_id_1", "user_id_2", "traces_1", "traces_2").agg(
        F.count("*").alias("met"), F.min(F.least("left_1", "left_2")).alias("left"), F.max(F.greatest("needed_1", "needed_2")).alias("needed"))
    # Whatever else two accounts share comes after the last trace they met in, and after the rarest of one of them.
    pairs = met.where(enough(F.col("met") - 1 + F.least("left", "needed")))
    pairs = materialize(pairs.select("user_id_1", "user_id_2", "traces_1", "traces_2"), "account_pairs")
    own, others = (shared.select(F.col("user_id").alias(f"user_id_{k}"), *trace) for k in (1, 2))
    common = pairs.join(own, "user_id_1").join(others, ["user_id_2", *trace]).groupBy(*pairs.columns).agg(F.count("*").alias("common"))
    components = connected_components(common.where(enough(F.col("common"))).select("user_id_1", "user_id_2"))

    grouped = attach_per_key(accounts, components.withColumnRenamed("node", "like"), ["like"])
    grouped = grouped.select("user_id", F.coalesce("component", "like").alias("group_id"), "traces")
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("accounts")).where("accounts > 1")
    return attach_per_key(grouped, sizes, ["group_id"], "inner").select("user_id", "group_id", "accounts", "traces")
