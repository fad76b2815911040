"""What users may do and do: rights gained after a refusal, and resources that don't suit them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailwatch.operators.cases import NOBODY
from trailwatch.operators.histories import UNKNOWN
from trailwatch.operators.joins import attach_per_key
from trailwatch.operators.lineage import materialize

# Actions that give a user more rights, in the lower case of cleaned events.
GRANTS = ("attachuserpolicy", "createaccesskey", "assumerole")


def rights_gained(events: DataFrame, grants: Sequence[str] = GRANTS) -> DataFrame:
    """Users who were refused an action and could do it the next time they tried.

    ``events`` have ``user_id``, ``action``, ``timestamp`` and ``refused`` (false: allowed). At one time,
    refusals count as earlier. ``used_grant`` tells whether the user did another action, one of ``grants``,
    between the refusal and the success.

    Events are put in order within each day; a day hands only its last moment on to the next."""
    known = events.where(~F.col("user_id").isin(*NOBODY) & (F.col("action") != UNKNOWN))
    moments = materialize(known.groupBy("user_id", "action", "timestamp", F.to_date("timestamp").alias("day")).agg(
        F.bool_or("refused").alias("refused"), F.bool_or(~F.col("refused")).alias("allowed")), "access_moments")
    key = ["user_id", "action"]
    last = moments.groupBy(*key, "day").agg(F.max(F.struct("timestamp", "refused", "allowed")).alias("last"))
    carried = last.withColumn("day", F.lead("day").over(Window.partitionBy(*key).orderBy("day"))).where("day is not null")
    carried = carried.select(*key, "last.timestamp", "day", "last.refused", "last.allowed", F.lit(True).alias("carried"))
    in_day = Window.partitionBy(*key, "day").orderBy("timestamp")
    before = F.lag(F.when(~F.col("allowed"), F.col("timestamp"))).over(in_day)
    refused_at = F.when(F.col("refused"), F.col("timestamp")).otherwise(before)
    gained = moments.withColumn("carried", F.lit(False)).unionByName(carried).withColumn("refused_at", refused_at)
    gained = gained.where("allowed and not carried and refused_at is not null").select(*key, "day", F.col("timestamp").alias("gained_at"), "refused_at")
    return _with_grants(materialize(gained, "rights_gained"), moments.where(F.col("allowed") & F.col("action").isin(*grants)), grants)


def _with_grants(gained: DataFrame, granted: DataFrame, grants: Sequence[str]) -> DataFrame:
    """Add ``used_grant``, from the latest time of each granting action up to each success."""
    latest = [f"grant_{k}" for k in range(len(grants))]
    at_grant = [F.when(F.col("granting") == g, F.col("gained_at")).alias(c) for g, c in zip(grants, latest)]
    granted = granted.select("user_id", "day", F.col("timestamp").alias("gained_at"), F.col("action").alias("granting"))
    events = gained.unionByName(granted, allowMissingColumns=True).select("*", *at_grant)
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("user_id", "day").agg(*(F.max(c).alias(c) for c in latest))
    days = days.select("user_id", "day", *(F.max(c).over(earlier_days).alias(f"{c}_before") for c in latest))
    so_far = Window.partitionBy("user_id", "day").orderBy("gained_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumns({c: F.max(c).over(so_far) for c in latest}).where("granting is null")
    found = attach_per_key(found, days, ["user_id", "day"])
    used = F.lit(False)
    for grant, c in zip(grants, latest):
        used = used | ((F.col("action") != grant) & F.coalesce(F.coalesce(c, f"{c}_before") >= F.col("refused_at"), F.lit(False)))
    return found.select("user_id", "action", "gained_at", "refused_at", used.alias("used_grant"))


def _with_others(pairs: DataFrame) -> DataFrame:
    """Add ``others``: ``interests`` less ``direction``, at length one (or zero if nothing is left)."""
    rest = pairs.withColumn("rest", array_to_vector(F.zip_with("interests", "direction", lambda x, y: x - y)))
    scaled = Normalizer(p=2.0, inputCol="rest", outputCol="scaled").transform(rest)
    return scaled.withColumn("others", vector_to_array("scaled")).drop("rest", "scaled")


def resource_familiarity(clean: DataFrame, width: int = 128) -> DataFrame:
    """How well each resource that a user accessed suits that user, judged by the other users of the resource.

    ``familiarity`` compares the user's other resources with those of every other user of this one
    (cosine of the two sets), added up and divided by the root of their number. It is null if nobody else
    uses the resource or the user has no other. The access in question has no part in it.

    Users are not compared one by one. Every resource has a random direction of ``width`` numbers; a
    user is the sum of its resources' directions, a resource the sum of its users'. Products of such sums
    estimate the number of common resources, and a single access can be taken out of them exactly."""
    known = clean.where((F.col("user_id") != UNKNOWN) & (F.col("resource") != UNKNOWN))
    pairs = materialize(known.groupBy("user_id", "resource").agg(F.count("*").alias("accesses")), "resource_users")
    sign = lambda k: (F.pmod(F.xxhash64("resource", k), F.lit(2)) * 2 - 1).cast("double")
    pairs = pairs.withColumn("direction", F.transform(F.sequence(F.lit(1), F.lit(width)), sign))
    total = lambda c: vector_to_array(Summarizer.sum(array_to_vector(F.col(c))))
    users = materialize(pairs.groupBy("user_id").agg(F.count("*").alias("resources"), total("direction").alias("interests")), "user_interests")
    pairs = _with_others(pairs.join(users, "user_id"))
    resources = materialize(pairs.groupBy("resource").agg((F.count("*") - 1).alias("other_users"), total("others").alias("audience")), "resource_audiences")
    products = F.zip_with("others", "audience", lambda x, y: x * y)
    # The user's own part of the audience has length one.
    suits = (F.aggregate(products, F.lit(0.0), lambda total, x: total + x) - 1) / F.sqrt("other_users")
    return pairs.join(resources, "resource").select(
        "user_id", "resource", "accesses", "other_users", F.when((F.col("other_users") > 0) & (F.col("resources") > 1), suits).alias("familiarity"))
