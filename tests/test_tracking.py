"""Tracking-table operators, the snapshot store and the retry pass."""

import datetime as dt

from leadflow import schemas
from leadflow.operators import retry as rt
from leadflow.operators import tracking as trk
from leadflow.sources.snapshots import SnapshotStore

NOW = dt.datetime(2025, 3, 31)
T = dt.datetime(2025, 3, 10)


def tracking_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TRACKING)


def row(rid, count, status, minutes=0, response=""):
    ts = T + dt.timedelta(minutes=minutes)
    return (rid, count, status, response, ts, ts)


def test_eligibility_cases(spark):
    rows = [row("a", 0, ""), row("b", 3, "Failure"), row("c", 1, "Empty"), row("d", 1, "success"),
            row("e", 4, "Failure"), row("f", 1, "Success"), row("g", 0, None), row("h", None, ""),
            row("i", 2, "FAILURE")]
    got = {r["request_id"] for r in trk.eligible_retries(tracking_df(spark, rows)).collect()}
    assert got == {"a", "b", "c", "d", "i"}
    exhausted = {r["request_id"] for r in trk.exhausted_requests(tracking_df(spark, rows)).collect()}
    assert exhausted == {"e"}


def test_register_is_insert_only_and_idempotent(spark):
    tracking = tracking_df(spark, [row("a", 2, "Failure"), row("a", 1, "Empty"), row("b", 0, "")])
    ids = spark.createDataFrame([("a",), ("c",), ("C",), ("",)], "request_id string")
    once = trk.register_requests(tracking, ids, NOW)
    rows = once.collect()
    assert len(rows) == 6
    fresh = {r["request_id"]: r for r in rows if r["create_ts"] == NOW}
    assert set(fresh) == {"c", "C", ""}
    assert all(r["retry_count"] == 0 and r["last_retry_status"] == "" and r["updated_ts"] == NOW for r in fresh.values())
    twice = trk.register_requests(once, ids, NOW + dt.timedelta(hours=1))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, rows))


def test_apply_updates_every_copy_and_keeps_row_count(spark):
    tracking = tracking_df(spark, [row("a", 2, "Failure"), row("a", None, "Empty"), row("b", 0, "")])
    results = spark.createDataFrame(
        [("a", "Success", "200: ok"), ("a", "Failure", "500: x"), ("zzz", "Failure", "x")],
        "request_id string, last_retry_status string, last_response string",
    )
    out = trk.apply_retry_results(tracking, results, NOW).collect()
    assert len(out) == 3
    a_rows = sorted((r["retry_count"] is None, r["retry_count"]) for r in out if r["request_id"] == "a")
    assert a_rows == [(False, 3), (True, None)]
    for r in out:
        assert r["create_ts"] == T
        if r["request_id"] == "a":
            assert (r["last_retry_status"], r["last_response"], r["updated_ts"]) == ("Success", "200: ok", NOW)
        else:
            assert r["updated_ts"] == T


def test_attach_and_orphans_split_eligible_ids(spark):
    eligible = tracking_df(spark, [row("a", 2, "Failure", 5), row("a", 1, "Empty", 1), row("b", 0, ""), row("c", 0, "")])
    payloads = spark.createDataFrame([("a", ("v",)), ("b", ("w",))], "request_id string, lead_data struct<Val:string>")
    work = {r["request_id"]: r for r in trk.attach_payloads(trk.eligible_retries(eligible), payloads).collect()}
    orphans = {r["request_id"] for r in trk.orphaned_requests(trk.eligible_retries(eligible), payloads).collect()}
    assert set(work) == {"a", "b"} and orphans == {"c"}
    assert work["a"]["retry_count"] == 1 and work["a"]["create_ts"] == T + dt.timedelta(minutes=1)


def test_validate_tracking_rules(spark):
    bad_time = ("t", 1, "Failure", "", T, T - dt.timedelta(seconds=1))
    rows = [row("d", 0, ""), row("d", 0, ""), row("n", None, None), row("o", 7, "Failure"),
            row("u", 1, "FAILURE"), row("m", 0, "Failure"), row("z", 2, ""), bad_time, row("ok", 1, "Empty")]
    got = sorted((r["request_id"], r["rule"]) for r in trk.validate_tracking(tracking_df(spark, rows)).collect())
    assert got == sorted([
        ("d", "duplicate_id"), ("d", "duplicate_id"), ("n", "null_count"), ("n", "null_status"),
        ("o", "count_out_of_range"), ("u", "unknown_status"), ("m", "status_count_mismatch"),
        ("z", "status_count_mismatch"), ("t", "time_order"),
    ])


def test_recent_and_retry_order(spark, tables):
    from leadflow.plans import retry_jobs

    tracking = spark.read.parquet(f"{tables}/lead_tracking.parquet").collect()
    recent = retry_jobs.recent_requests(spark, tables).orderBy("position").collect()
    key = lambda r: (-r["create_ts"].timestamp(), r["request_id"], -r["updated_ts"].timestamp())
    expect = sorted(tracking, key=key)[:10]
    assert [r["request_id"] for r in recent] == [r["request_id"] for r in expect]
    assert [r["position"] for r in recent] == list(range(1, 11))
    order = retry_jobs.retry_order(spark, tables).orderBy("position").collect()
    eligible = [r for r in tracking if r["retry_count"] is not None and r["last_retry_status"] is not None
                and r["retry_count"] < 4 and r["last_retry_status"] != "Success"]
    expect = sorted(eligible, key=lambda r: (r["create_ts"], r["request_id"], r["retry_count"]))
    assert [(r["request_id"], r["position"]) for r in order] == [(r["request_id"], i + 1) for i, r in enumerate(expect)]


def test_classify_retry_results_decision_table(spark):
    rows = [
        ("s", 200, '{"status":"success","message":"ok"}', None, None),
        ("e", 200, '{"status":"empty","message":"no content"}', None, None),
        ("f", 200, '{"status":"failure"}', None, None),
        ("t", 200, "not json", None, None),
        ("q", 525, '"Status code: 503, Response: busy"', None, None),
        ("to", None, None, "timeout", "Read timed out"),
        ("c", None, None, "connection", "refused"),
        ("x", 502, "x" * 1200, None, None),
        ("n", 429, '{"message":null}', None, None),
        ("a", 201, "[1, 2]", None, None),
        ("em", 204, "", None, None),
        ("u", 503, '{"message":"ünï"}', None, None),
    ]
    df = spark.createDataFrame(rows, schemas.RETRY_RESPONSES)
    got = {r["request_id"]: r for r in rt.classify_retry_results(df.union(df)).collect()}
    assert len(got) == len(rows)
    expect = {
        "s": (200, "Success", "200: ok"), "e": (200, "Empty", "200: no content"),
        "f": (200, "Success", '200: {"status":"failure"}'), "t": (200, "Success", "200: not json"),
        "q": (525, "Failure", "525: Status code: 503, Response: busy"),
        "to": (408, "Failure", "408: Request timeout"), "c": (500, "Failure", "500: Request failed: refused"),
        "x": (502, "Failure", "502: " + "x" * 995), "n": (429, "Failure", "429: None"),
        "a": (201, "Failure", "201: [1, 2]"), "em": (204, "Failure", "204: "),
        "u": (503, "Failure", "503: ünï"),
    }
    for k, (code, status, msg) in expect.items():
        assert (got[k]["code"], got[k]["last_retry_status"], got[k]["last_response"]) == (code, status, msg), k


def test_payloads_write_nulls(spark):
    df = spark.createDataFrame(
        [("a", (None, "v")), ("b", (("1", None, "n"), None))],
        "request_id string, lead_data struct<Id:struct<Sequence:string,Source:string,Name:string>,Val:string>",
    )
    import json

    got = {r["request_id"]: json.loads(r["payload"]) for r in rt.build_retry_payloads(df).collect()}
    assert got["a"] == {"Id": None, "Val": "v"}
    assert got["b"] == {"Id": {"Sequence": "1", "Source": None, "Name": "n"}, "Val": None}


def test_snapshot_store_ignores_unfinished(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/store", schemas.TRACKING)
    first = store.read()
    assert first.count() == 0 and first.schema == schemas.TRACKING
    v1 = tracking_df(spark, [row("a", 0, ""), row("a", 0, "")])
    store.save(v1)
    store.write_uncommitted(tracking_df(spark, [row("b", 1, "Failure")]), "snapshot", 2)
    assert sorted(r["request_id"] for r in store.read().collect()) == ["a", "a"]
    store.save(tracking_df(spark, [row("c", 1, "Failure")]))
    assert [r["request_id"] for r in store.read().collect()] == ["c"]
    assert store.latest_version() == 2


def test_backlog_equals_its_steps(spark, tables):
    from leadflow.plans import failure_queue
    from leadflow.sources.tables import read_table

    tracking = read_table(spark, tables, "lead_tracking")
    payloads = failure_queue.latest_payloads(spark, tables).cache()
    due = trk.eligible_retries(trk.register_requests(tracking, payloads, NOW))
    backlog = trk.retry_backlog(tracking, payloads, NOW).cache()
    for got, want in [
        (backlog.where("has_lead").drop("has_lead"), trk.attach_payloads(due, payloads)),
        (backlog.where("NOT has_lead").drop("has_lead", "lead_data"), trk.orphaned_requests(due, payloads)),
    ]:
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
