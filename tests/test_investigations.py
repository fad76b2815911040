import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.duckdb_compare import assert_same_rows, data_dir
from trailwatch.operators import access, cases
from trailwatch.operators.components import connected_components
from trailwatch.plans import investigations
from trailwatch.plans.activity import clean_activity_log

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_cases_match_duckdb_sql(spark, scale, tmp_path):
    d = data_dir(scale)
    assert_same_rows(investigations.alert_cases(spark, d, str(tmp_path)), d, investigations.ALERT_CASES_SQL)
    events = spark.read.parquet(str(tmp_path / "case_events"))
    assert events.where("case_id is null").count() == 0 and events.count() == spark.read.parquet(f"{d}/scored_events.parquet").where("anomaly_score < 0").count()


def _groups(links):
    """Smallest member of each node's group, by following links one at a time."""
    found = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_chains_hubs_and_random_links(spark):
    rng = random.Random(4)
    links = [(k, k + 1) for k in range(60)] + [(500, k) for k in range(501, 700)] + [(1000 + rng.randrange(300), 1000 + rng.randrange(300)) for _ in range(170)]
    rng.shuffle(links)
    links = [(a, b) for a, b in links if a != b]
    found = connected_components(spark.createDataFrame(links + links[:9], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(_groups(links).items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_lockstep_pairs_equal_all_pairs(spark):
    """Made-up accounts: scripts that follow one plan with gaps, exact copies, and a busy office address."""
    rng = random.Random(8)
    plans = [[(f"10.0.{p}.{rng.randrange(3)}", rng.randrange(300)) for _ in range(30)] for p in range(6)]
    traces = {f"bot{p}-{k}": {t for t in plan if rng.random() < 0.75} for p, plan in enumerate(plans) for k in range(6)}
    traces |= {f"copy{k}": set(plans[0][:12]) for k in range(4)} | {f"few{k}": set(plans[1][:9]) for k in range(3)}
    traces |= {f"office{k}": {("10.9.9.9", s) for s in rng.sample(range(40), 20)} for k in range(25)}
    rows = [(u, ip, START + dt.timedelta(minutes=10 * slot + rng.randrange(10))) for u, own in traces.items() for ip, slot in own]
    rows += rows[:50] + [("unknown", ip, at) for _, ip, at in rows[:40]]
    events = spark.createDataFrame(rows, "user_id string, ip_address string, timestamp timestamp_ntz")
    together = lambda a, b: len(a & b) >= 10 and 2 * len(a & b) >= len(a | b)
    group = _groups([(a, b) for a in traces for b in traces if a < b and together(traces[a], traces[b])])
    want = {u: (g, list(group.values()).count(g), len(traces[u])) for u, g in group.items()}
    assert {r.user_id: (r.group_id, r.accounts, r.traces) for r in cases.lockstep_accounts(events).collect()} == want
    assert len(want) > 20


def test_rights_gained_equal_a_walk_through_the_events(spark):
    rng = random.Random(5)
    actions = ["getobject", "assumerole", "createaccesskey", "stopinstances"]
    rows = [(rng.choice(["ann", "bo", "Bo"]), rng.choice(actions), START + dt.timedelta(hours=rng.randrange(400)), rng.random() < 0.4) for _ in range(700)]
    rows += [("unknown", "getobject", START, True), ("unknown", "getobject", START, False)]
    want, last = {}, {}
    for user, action, at, refused in sorted(set(rows[:700]), key=lambda r: (r[2], not r[3])):
        before = last.get((user, action))
        if not refused and before and before[1]:
            used = any(u == user and a != action and a in access.GRANTS and not no and before[0] <= t <= at for u, a, t, no in rows)
            want[user, action, at] = (before[0], used)
        last[user, action] = (at, refused)
    found = access.rights_gained(spark.createDataFrame(rows + rows[:90], "user_id string, action string, timestamp timestamp_ntz, refused boolean"))
    assert {(r.user_id, r.action, r.gained_at): (r.refused_at, r.used_grant) for r in found.collect()} == want
    assert found.count() == len(want) and {used for _, used in want.values()} == {True, False}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rights_gained_in_documents(spark, scale, tmp_path):
    found = investigations.rights_gained_after_refusal(spark, data_dir(scale), str(tmp_path)).collect()
    assert len({r[:3] for r in found}) == len(found) and all(r.refused_at <= r.gained_at for r in found)
    assert scale == "odd" or found
    assert spark.read.parquet(str(tmp_path / "quarantine")).columns == ["file_id", "error"]


def test_familiarity_is_close_to_comparing_all_users(spark):
    rng = random.Random(6)
    owned = {f"u{k}": {f"r{k % 4}-{rng.randrange(8)}" for _ in range(rng.randrange(1, 7))} for k in range(60)} | {"only": {"own"}, "two": {"mine", "r0-1"}}
    rows = [(u, r) for u, own in owned.items() for r in own] * 2 + [("unknown", "r0-1"), ("u1", "unknown")]
    found = access.resource_familiarity(spark.createDataFrame(rows, "user_id string, resource string"), width=4096).collect()
    assert len(found) == sum(map(len, owned.values()))
    for r in found:
        rest, others = owned[r.user_id] - {r.resource}, [own - {r.resource} for u, own in owned.items() if u != r.user_id and r.resource in own]
        assert (r.accesses, r.other_users) == (2, len(others))
        if not rest or not others:
            assert r.familiarity is None
        else:
            want = sum(len(rest & o) / (len(rest) * len(o)) ** 0.5 for o in others if o) / len(others) ** 0.5
            assert abs(r.familiarity - want) < 0.15


def test_accesses_added_at_random_are_less_familiar(spark):
    clean = clean_activity_log(spark, data_dir("sf0.01")).where("user_id <> 'unknown' and resource <> 'unknown'").select("user_id", "resource")
    users, has = defaultdict(set), defaultdict(set)
    for u, r in clean.distinct().collect():
        users[r].add(u)
        has[u].add(r)
    rng = random.Random(7)
    added = [(u, rng.choice(sorted(r for r in users if u not in users[r] and len(users[r]) > 1))) for u in rng.sample(sorted(has), 50)]
    scores = access.resource_familiarity(clean.union(spark.createDataFrame(added, clean.schema))).where("familiarity is not null").collect()
    unusual = [r.familiarity for r in scores if (r.user_id, r.resource) in set(added)]
    usual = [r.familiarity for r in scores if (r.user_id, r.resource) not in set(added)]
    assert len(unusual) > 30 and sum(a < b for a in unusual for b in usual) >= 0.9 * len(unusual) * len(usual)


def test_accounts_that_seldom_meet_are_not_compared(spark, monkeypatch):
    """Made-up accounts of one office: each pair meets now and then, only the two scripts keep in step."""
    rng = random.Random(9)
    traces = {f"office{k}": rng.sample(range(400), 40) for k in range(40)}
    traces["script1"] = list(range(40))
    traces["script2"] = traces["script1"][:36] + [500]
    rows = [(u, "10.9.9.9", START + dt.timedelta(minutes=10 * slot)) for u, own in traces.items() for slot in own]
    stored = {}

    def store(df, name="stored"):
        stored[name] = df.localCheckpoint()
        return stored[name]

    monkeypatch.setattr(cases, "materialize", store)
    found = cases.lockstep_accounts(spark.createDataFrame(rows, "user_id string, ip_address string, timestamp timestamp_ntz")).collect()
    assert sorted(r.user_id for r in found) == ["script1", "script2"]
    assert stored["account_pairs"].count() < 20


def test_familiarity_needs_no_python_worker(spark, capsys):
    events = spark.createDataFrame([("ann", "a"), ("ann", "b"), ("bo", "a"), ("bo", "c")], "user_id string, resource string")
    access.resource_familiarity(events).explain()
    assert "Python" not in capsys.readouterr().out
