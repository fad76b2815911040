"""What users do over time: sessions, changes of place, failures that end in a success, and
links through shared addresses.

A user may have a tenth of the log, so no step sorts all events of a user in one task. Events
are first added up in slots of time; only slots, whose number depends on the length of the log
and not on its rows, are put in order for each user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailwatch.operators.features import EXACT_SUM
from trailwatch.operators.joins import attach_per_key
from trailwatch.operators.lineage import materialize

UNKNOWN = "unknown"


def time_slot(minutes: int) -> Column:
    """Number of the stretch of so many minutes that an event falls into."""
    at = F.col("timestamp")
    minute = F.unix_date(at.cast("date")).cast("long") * 1440 + F.hour(at) * 60 + F.minute(at)
    return F.floor(minute / minutes)


def _span(minutes: int) -> Column:
    return F.make_dt_interval(mins=F.lit(minutes))


def slots_in_sessions(clean: DataFrame, gap_minutes: int, *sums: Column, key: str = "user_id") -> DataFrame:
    """Each user's slots of ``gap_minutes`` that have events, with their first and last event time, the
    ``sums`` and the number of the session they belong to. ``key`` may name another column than the user's."""
    slots = clean.groupBy(key, time_slot(gap_minutes).alias("slot")).agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), *sums)
    in_order = Window.partitionBy(key).orderBy("slot")
    continues = F.coalesce(F.col("start") - F.lag("end").over(in_order) <= _span(gap_minutes), F.lit(False))
    return slots.withColumn("opens", (~continues).cast("long")).withColumn("session", F.sum("opens").over(in_order))


def user_sessions(clean: DataFrame, gap_minutes: int = 30, large_mb: float = 500.0) -> DataFrame:
    """Sessions of each user: a pause of more than ``gap_minutes`` ends one. ``is_large`` marks
    those that moved more than ``large_mb``.

    Events of one slot are never more than the gap apart, so they are added up before the
    slots are joined to sessions."""
    numbered = slots_in_sessions(
        clean, gap_minutes, F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == "failed").alias("failed"),
        F.sum(F.col("data_volume_mb").try_cast(EXACT_SUM)).alias("volume"))
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("events").alias("events"),
        F.sum("failed").alias("failed_events"), F.coalesce(F.sum("volume").cast("double"), F.lit(0.0)).alias("volume_mb"))
    return sessions.drop("session").withColumn("is_large", F.round("volume_mb", 6) > large_mb)


def unusual_action_sequences(clean: DataFrame, gap_minutes: int = 30, weight: float = 10.0) -> DataFrame:
    """How unusual the order of actions in each session is for its user.

    An event and the next one in its session are a step between their actions. A step's probability
    comes from the user's own steps, with those of all users counting as ``weight`` more of them.
    ``surprise`` is the mean of its negative logarithm (base 2), ``rarest_from`` and ``rarest_to`` the least
    likely step. Sessions of one event have no row. Events are put in order within each slot; a slot's
    last event only needs the first of the next slot, so a session of any length is spread over tasks."""
    moment = F.struct("timestamp", "action")
    slots = slots_in_sessions(clean, gap_minutes, F.min(moment).alias("first"))
    per_user, per_session = Window.partitionBy("user_id").orderBy("slot"), Window.partitionBy("user_id", "session")
    following = F.lead(F.struct("session", "first")).over(per_user)
    slots = slots.select("user_id", "slot", F.min("start").over(per_session).alias("session_start"),
                         F.when(following["session"] == F.col("session"), following["first"]).alias("after"))
    in_slot = Window.partitionBy("user_id", "slot").orderBy("timestamp", "action")
    steps = clean.select("user_id", time_slot(gap_minutes).alias("slot"), "timestamp", "action").withColumn("next", F.lead(moment).over(in_slot))
    steps = steps.join(slots, ["user_id", "slot"]).withColumn("next", F.coalesce("next", "after")).where("next is not null")
    # A session's equal steps are one row from here on.
    steps = materialize(steps.groupBy("user_id", "session_start", F.col("action").alias("rarest_from"), F.col("next.action").alias("rarest_to")).agg(
        F.count("*").alias("n"), F.min(F.struct("timestamp", "action", "next")).alias("place")), "session_steps")

    own = steps.groupBy("user_id", "rarest_from", "rarest_to").agg(F.sum("n").alias("own"))
    total = lambda column, *keys: F.sum(column).over(Window.partitionBy(*keys))
    everyone = own.groupBy("rarest_from", "rarest_to").agg(F.sum("own").alias("all")).withColumn("share", F.col("all") / total("all", "rarest_from"))
    own = own.withColumn("own_from", total("own", "user_id", "rarest_from"))
    own = attach_per_key(own, everyone.drop("all"), ["rarest_from", "rarest_to"])
    chance = (F.col("own") + weight * F.col("share")) / (F.col("own_from") + weight)
    steps = attach_per_key(steps, own.select("user_id", "rarest_from", "rarest_to", chance.alias("p")), ["user_id", "rarest_from", "rarest_to"])
    lowest = F.min("p").over(Window.partitionBy("user_id", "session_start"))
    rarest = F.min_by(F.struct("rarest_from", "rarest_to"), F.when(F.col("p") <= F.col("lowest") + 1e-9, F.col("place")))
    found = steps.withColumn("lowest", lowest).groupBy("user_id", "session_start").agg(
        F.sum("n").alias("steps"), (F.sum(-F.log2("p") * F.col("n")) / F.sum("n")).alias("surprise"), rarest.alias("rarest"))
    return found.select("user_id", "session_start", "steps", "surprise", "rarest.*")


def lasting_volume_shifts(clean: DataFrame, most_chance: float = 0.01) -> DataFrame:
    """When each user began to move lastingly more or less data a day (Pettitt's change-point test).

    Every day but the first may start a new level. Its ``balance`` counts the pairs of an earlier and a
    later day in which the later one moved more, less those in which it moved less, so one extreme
    day weighs no more than any other. The day with the largest balance is kept, with the median
    volumes before and after and the ``chance`` of such a balance without a shift. Pairs are never
    formed: the balance is a running sum of how many of the user's days are above and below each.
    A user has at most one row per day of the log here, whatever the number of events."""
    volume = F.round(F.coalesce(F.sum(F.col("data_volume_mb").try_cast(EXACT_SUM)), F.lit(0)).cast("double"), 6)
    days = materialize(clean.groupBy("user_id", F.to_date("timestamp").alias("day")).agg(volume.alias("volume")), "daily_volumes")
    user, same, in_order = Window.partitionBy("user_id"), Window.partitionBy("user_id", "volume"), Window.partitionBy("user_id").orderBy("day")
    ranked = days.withColumns({"days": F.count("*").over(user), "below": F.rank().over(user.orderBy("volume")).cast("long") - 1, "equal": F.count("*").over(same)})
    lead = F.col("days") - F.col("equal") - 2 * F.col("below")
    splits = ranked.withColumn("balance", F.sum(lead).over(in_order.rowsBetween(Window.unboundedPreceding, -1))).where("balance is not null")
    best = splits.groupBy("user_id", "days").agg(F.max_by(F.struct("day", "balance"), F.struct(F.abs("balance"), -F.unix_date("day"))).alias("best"))
    best = best.select("user_id", "days", F.col("best.day").alias("shift_date"), "best.balance")
    n = F.col("days").cast("double")
    chance = F.least(F.lit(1.0), 2 * F.exp(-6 * F.pow("balance", F.lit(2)) / (n * n * n + n * n)))
    of_side = lambda later: F.median(F.when((F.col("day") >= F.col("shift_date")) == later, F.col("volume")))
    medians = days.join(best, "user_id").groupBy(*best.columns).agg(of_side(False).alias("median_before"), of_side(True).alias("median_after"))
    return medians.withColumn("chance", chance).withColumn("is_lasting", F.col("chance") <= most_chance)


def rapid_location_changes(clean: DataFrame, within_minutes: int = 60) -> DataFrame:
    """Users seen in two places at most ``within_minutes`` apart, one row per change.

    Only the last event of the slot before can be close enough to the first of a slot, so each
    slot is searched by itself with that one event added."""
    seen = clean.where((F.col("user_id") != UNKNOWN) & (F.col("location") != UNKNOWN))
    seen = materialize(seen.select("user_id", "timestamp", "location", time_slot(within_minutes).alias("slot")).distinct(), "places_seen")
    last = seen.groupBy("user_id", "slot").agg(F.max(F.struct("timestamp", "location")).alias("last"))
    carried = last.select("user_id", "last.timestamp", "last.location", (F.col("slot") + 1).alias("slot"), F.lit(True).alias("carried"))
    in_order = Window.partitionBy("user_id", "slot").orderBy("timestamp", "location")
    pairs = seen.withColumn("carried", F.lit(False)).unionByName(carried).withColumn("before", F.lag(F.struct("timestamp", "location")).over(in_order))
    changed = (F.col("before.location") != F.col("location")) & (F.col("timestamp") - F.col("before.timestamp") <= _span(within_minutes))
    return pairs.where(~F.col("carried") & changed).select(
        "user_id", F.col("timestamp").alias("to_time"), F.col("location").alias("to_location"),
        F.col("before.timestamp").alias("from_time"), F.col("before.location").alias("from_location"))


def successes_after_failures(clean: DataFrame, least_failures: int = 5) -> DataFrame:
    """Runs of at least ``least_failures`` failed events of a user that end in a success.
    At one time, failures count as earlier than successes.

    A run is known by the success that ends it. That is looked up within the day first; only
    the failures after a day's last success, one row per user and day, look at later days."""
    moments = clean.where(F.col("status").isin("failed", "success")).groupBy("user_id", "timestamp").agg(
        F.count_if(F.col("status") == "failed").alias("failures"), F.max(F.when(F.col("status") == "success", F.col("timestamp"))).alias("success"))
    day = F.col("timestamp").cast("date")
    backwards = Window.partitionBy("user_id", "day").orderBy(F.desc("timestamp")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    failed_at = F.when(F.col("failures") > 0, F.col("timestamp"))
    parts = (moments.withColumn("day", day).withColumn("success_at", F.min("success").over(backwards))
             .groupBy("user_id", "day", "success_at").agg(F.min(failed_at).alias("first"), F.max(failed_at).alias("last"), F.sum("failures").alias("failures")))
    parts = materialize(parts, "failure_runs")
    later = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = parts.groupBy("user_id", "day").agg(F.min("success_at").alias("success")).withColumn("next_success", F.min("success").over(later))
    open_ended = parts.where("success_at is null").join(days, ["user_id", "day"]).withColumn("success_at", F.col("next_success"))
    runs = parts.where("success_at is not null").unionByName(open_ended.select(parts.columns)).where("success_at is not null")
    runs = runs.groupBy("user_id", "success_at").agg(F.min("first").alias("first_failure"), F.max("last").alias("last_failure"), F.sum("failures").alias("failures"))
    return runs.where(F.col("failures") >= least_failures)


def hops_from_watchlist(clean: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Fewest steps from each user to a watchlisted one, where a step joins two users with failed
    events from one address; null without such a chain.

    Each round goes from the users found last to their addresses and on to the addresses'
    users. Users of an address are never paired, and every address is visited once."""
    failed = clean.where((F.col("status") == "failed") & (F.col("user_id") != UNKNOWN) & (F.col("ip_address") != UNKNOWN))
    uses = materialize(failed.select("user_id", "ip_address").distinct(), "failed_addresses")
    latest = reached = materialize(watchlist.select("user_id", F.lit(0).alias("hops")).distinct(), "reached_users")
    visited, hops = None, 0
    while not latest.isEmpty():
        hops += 1
        addresses = uses.join(latest, "user_id", "left_semi").select("ip_address").distinct()
        if visited is not None:
            addresses = addresses.join(visited, "ip_address", "left_anti")
        addresses = materialize(addresses, "visited_addresses")
        visited = addresses if visited is None else visited.union(addresses)
        found = uses.join(addresses, "ip_address", "left_semi").select("user_id").distinct()
        latest = materialize(found.join(reached, "user_id", "left_anti").withColumn("hops", F.lit(hops)), "reached_users")
        reached = reached.union(latest)
    others = uses.select("user_id").distinct().join(reached, "user_id", "left_anti")
    return reached.union(others.withColumn("hops", F.lit(None).cast("int")))
