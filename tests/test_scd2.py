"""SCD2 history against a plain-Python replay of the versioning rules."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rental_warehouse.operators import scd2

TRACKED = (
    scd2.TrackedAttribute("name", scd2.TEXT),
    scd2.TrackedAttribute("latitude", scd2.COORD, 1e-9),
    scd2.TrackedAttribute("longitude", scd2.COORD, 1e-9),
    scd2.TrackedAttribute("license", scd2.TEXT),
)
DDL = "listing_id bigint, effective_at timestamp_ntz, name string, latitude double, longitude double, license string"
T0 = dt.datetime(2025, 1, 1)


def _differs(rule, a, b):
    if rule == scd2.TEXT:
        return (a or "") != (b or "")
    if a is None and b is None:
        return False
    if a is None or b is None:
        return True
    return not abs(a - b) < 1e-9


def replay(rows):
    """Versions and change labels by applying the loads one at a time."""
    by_time = sorted(rows, key=lambda r: r[1])
    versions, events = {}, []
    for r in by_time:
        key, t, attrs = r[0], r[1], dict(zip([a.name for a in TRACKED], r[2:]))
        vs = versions.setdefault(key, [])
        if not vs:
            vs.append({"version": 1, "from": t, "to": None, **attrs})
            events.append((key, t, "new", [], 1))
            continue
        cur = vs[-1]
        diff = [a.name for a in TRACKED if _differs(a.rule, cur[a.name], attrs[a.name])]
        if diff:
            cur["to"] = t
            vs.append({"version": cur["version"] + 1, "from": t, "to": None, **attrs})
            events.append((key, t, "changed", diff, cur["version"] + 1))
        else:
            events.append((key, t, "unchanged", [], cur["version"]))
    flat = sorted((k, v["version"], v["name"], v["latitude"], v["longitude"], v["license"], v["from"], v["to"],
                   v["to"] is None) for k, vs in versions.items() for v in vs)
    return flat, sorted(events)


def generated_rows(seed=3, listings=60, loads=6):
    rnd = random.Random(seed)
    rows = []
    for k in range(listings):
        name, lat, lon, lic = f"Flat {k}", 44.0 + k / 100, 20.0 + k / 100, (f"L-{k}" if k % 3 else None)
        for d in range(loads):
            if rnd.random() < 0.15 and d:
                continue  # absent from this load
            c = rnd.random()
            if c < 0.1:
                base = name or "Flat"
                name = base.upper() if rnd.random() < 0.5 else base + " x"
            elif c < 0.2:
                lat += 4e-10  # drift that adds up across loads
            elif c < 0.25:
                lat += 1e-6
            elif c < 0.3:
                lon = None if lon is not None else 20.0
            elif c < 0.35:
                lic = "" if lic is None else (None if lic == "" else lic)
            elif c < 0.4:
                name = None if name else ""
            rows.append((k, T0 + dt.timedelta(days=d), name, lat, lon, lic))
    return rows


def _spark_history(spark, rows):
    app = spark.createDataFrame(rows, DDL)
    hist = scd2.fold_history(app, ["listing_id"], TRACKED)
    v = scd2.versions_table(hist, ["listing_id"], TRACKED)
    e = scd2.events_table(hist, ["listing_id"])
    return v, e


def test_fold_matches_replay(spark):
    rows = generated_rows()
    v, e = _spark_history(spark, rows)
    want_v, want_e = replay(rows)
    got_v = sorted(tuple(r) for r in v.select("listing_id", "version", "name", "latitude", "longitude", "license",
                                              "effective_from", "effective_to", "is_current").collect())
    assert got_v == want_v
    got_e = sorted((r.listing_id, r.effective_at, r.change, list(r.changed_attributes), r.version) for r in e.collect())
    assert got_e == want_e


def test_drift_below_tolerance_adds_up(spark):
    rows = [(1, T0 + dt.timedelta(days=d), "a", 44.0 + d * 4e-10, 20.0, None) for d in range(4)]
    v, e = _spark_history(spark, rows)
    # 0, 4e-10, 8e-10 stay within 1e-9 of the version start; 1.2e-9 does not.
    assert [r.change for r in e.orderBy("effective_at").collect()] == ["new", "unchanged", "unchanged", "changed"]
    assert v.count() == 2


def test_history_goes_on_from_stored_versions(spark):
    """One load at a time, each from the versions in force, gives what all loads at once give."""
    rows = generated_rows(seed=5, listings=30, loads=4)
    want, _ = _spark_history(spark, rows)
    stored = []
    for d in range(4):
        t = T0 + dt.timedelta(days=d)
        batch = spark.createDataFrame([(*r, None) for r in rows if r[1] == t], DDL + ", version int")
        in_force = spark.createDataFrame([(v.listing_id, v.effective_from, v.name, v.latitude, v.longitude, v.license, v.version)
                                          for v in stored if v.is_current], batch.schema)
        known = in_force.join(batch, "listing_id", "left_semi").select(batch.columns)
        history = scd2.fold_history(batch.unionByName(known), ["listing_id"], TRACKED)
        new = scd2.versions_table(history, ["listing_id"], TRACKED).collect()
        restated = {(v.listing_id, v.version) for v in new}
        stored = [v for v in stored if (v.listing_id, v.version) not in restated] + new
    assert sorted(map(tuple, stored), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_history_takes_up_the_last_stored_version(spark):
    t = [T0 + dt.timedelta(days=d) for d in range(3)]
    rows = [(1, t[0], "a", None, None, None, 1), (1, t[1], "b", None, None, None, 2), (1, t[2], "b", None, None, None, None),
            (2, t[0], "a", None, None, None, 1)]  # listing 2 does not appear again
    history = scd2.fold_history(spark.createDataFrame(rows, DDL + ", version int"), ["listing_id"], TRACKED)
    got = scd2.versions_table(history, ["listing_id"], TRACKED).select("listing_id", "version", "name", "effective_from").collect()
    assert [tuple(r) for r in got] == [(1, 2, "b", t[1])]


def test_integrity_audit_flags_broken_history(spark):
    schema = "host_id bigint, version int, host_name string, effective_from timestamp_ntz, effective_to timestamp_ntz, is_current boolean"
    t1, t2, t3 = T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    rows = [
        (1, 1, "a", t1, t2, False), (1, 2, "b", t2, None, True),          # fine
        (2, 1, "a", t1, None, True), (2, 2, "b", t2, None, True),         # two current, overlap
        (3, 1, "a", t1, t2, False), (3, 2, "b", t3, None, True),          # gap
        (4, 1, "a", t2, t1, False), (4, 3, "b", t1, None, True),          # bad interval, versions 1,3
    ]
    out = {r.rule: r.violations for r in scd2.integrity_audit(spark.createDataFrame(rows, schema), ["host_id"], "dim_host").collect()}
    assert out["one_current"] == 1
    assert out["no_overlap"] >= 1
    assert out["no_gap"] >= 1
    assert out["valid_interval"] == 1
    assert out["unique_version"] == 1


def test_as_of(spark):
    rows = [(1, T0, "a", 1.0, 1.0, None), (1, T0 + dt.timedelta(days=2), "b", 1.0, 1.0, None),
            (2, T0 + dt.timedelta(days=3), "c", 1.0, 1.0, None)]
    v, _ = _spark_history(spark, rows)
    at = lambda t: sorted((r.listing_id, r.name) for r in scd2.as_of(v, F.lit(t).cast("timestamp_ntz")).collect())
    assert at(T0 + dt.timedelta(days=1)) == [(1, "a")]
    assert at(T0 + dt.timedelta(days=2)) == [(1, "b")]
    assert at(T0 + dt.timedelta(days=3)) == [(1, "b"), (2, "c")]
