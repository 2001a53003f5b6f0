"""Token request validation, the issuance chain and answers."""

import datetime as dt
import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadflow.functions.time import ntz_literal
from leadflow.operators import tokens as tok
from tests.plain_json import token_request_fields

T0 = dt.datetime(2025, 3, 3)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp_ntz, body string")


def test_validation_rules(spark):
    # Request bodies made up for the test, including malformed ones.
    bodies = [
        '{"ip":" 1.2.3.4 ","timestamp":"t1"}',
        r'{"IP":" 1.2.3.4\t","Timestamp":"t2"}',
        '{"ip":"a","ip":"b","timestamp":"t"}',
        '{"ip":"1.2.3.4","timestamp":12.50}',
        '{"ip":"1.2.3.4","timestamp":true}',
        '{"ip":["x"],"timestamp":"t"}',
        '{"ip":"  ","timestamp":"t"}',
        '{"ip":"1.2.3.4"}',
        '{"ip":"1.2.3.4","timestamp":""}',
        '{"ip":null,"timestamp":"t"}',
        "{bad",
        "null",
        "[]",
        None,
        "",
        '{"ip":"1.2.3.4","timestamp":"t"} x',
        "{'ip':'1.2.3.4','timestamp':'t'}",
        '{"ip":"　1.2.3.4　","timestamp":" t "}',
        '{"ip":"1.2.3.4\t","timestamp":"t"}',
    ]
    df = requests_df(spark, [(i, T0, b) for i, b in enumerate(bodies)])
    got = {r["seq"]: r for r in tok.validate_token_requests(df).collect()}
    expect_status = [200, 200, 200, 200, 400, 400, 417, 417, 417, 417, 400, 400, 400, 400, 400, 400, 400, 200, 400]
    assert [got[i]["status"] for i in range(len(bodies))] == expect_status
    assert got[0]["ip"] == "1.2.3.4" and got[1]["ip"] == "1.2.3.4" and got[17]["ip"] == "1.2.3.4"
    assert got[2]["ip"] == "b"
    assert got[3]["client_timestamp"] == "12.50"
    assert got[17]["client_timestamp"] == " t "
    assert got[4]["message"] == "Invalid JSON" and got[4]["ip"] is None
    assert got[6]["message"] == "IP and timestamp required"
    assert got[0]["message"] is None


def test_sample_token_value(spark):
    df = spark.createDataFrame([("192.168.1.1", "2024-01-01T00:00:00Z")], "ip string, ts string")
    value = df.select(tok.token_text(F.col("ip"), F.col("ts"))).first()[0]
    assert value == "5sPIQk7Uu+A5y2hUZ+CvIx0Vhtz4VNVQMQMFLUE/F10="


def test_chain_reissues_only_after_expiry(spark):
    hours = [0, 10, 24, 30, 47, 48, 100]
    valid = spark.createDataFrame(
        [(i, "1.1.1.1", T0 + dt.timedelta(hours=h), f"t{h}") for i, h in enumerate(hours)],
        "seq bigint, ip string, received_at timestamp_ntz, client_timestamp string",
    )
    chain = tok.token_chain(valid)
    issued = sorted(r["issued_at"] for r in tok.issue_tokens(valid).collect())
    assert issued == [T0 + dt.timedelta(hours=h) for h in (0, 24, 48, 100)]
    hits = {r["seq"]: r["cache_hit"] for r in tok.answer_token_requests(
        valid.select("seq", "received_at", "ip", F.lit(200).alias("status"), F.lit(None).cast("string").alias("message")),
        chain).collect()}
    assert [hits[i] for i in range(len(hours))] == [False, True, False, True, True, False, False]


def brute_force_tokens(rows, ttl=dt.timedelta(hours=24)):
    """Plain Python issuance: per ip in (received_at, seq) order."""
    by_ip = {}
    for r in sorted(rows, key=lambda r: (r["ip"], r["received_at"], r["seq"])):
        by_ip.setdefault(r["ip"], []).append(r)
    out = {}
    for ip, reqs in by_ip.items():
        expires = None
        for r in reqs:
            if expires is None or r["received_at"] >= expires:
                expires = r["received_at"] + ttl
                out[(ip, r["received_at"])] = r["seq"]
    return out


def python_valid_requests(path):
    seen = {}
    for r in pq.read_table(path).to_pylist():
        seen[r["seq"]] = r
    rows = []
    for r in seen.values():
        ok, ip, ts = token_request_fields(r["body"])
        if not ok:
            continue
        ip = None if ip is None else ip.strip()
        if not ip or not ts:
            continue
        rows.append({"seq": r["seq"], "ip": ip, "received_at": r["received_at"]})
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_chain_matches_brute_force(spark, data_root, scale):
    path = f"{data_root}/{scale}/token_requests.parquet"
    from leadflow.plans import token_jobs

    got = {(r["ip"], r["issued_at"]): r["seq"] for r in token_jobs.tokens_table(spark, f"{data_root}/{scale}").collect()}
    assert got == brute_force_tokens(python_valid_requests(path))


def test_intervals_never_overlap_and_answers_agree(spark, tables):
    from leadflow.plans import token_jobs

    tokens = token_jobs.tokens_table(spark, tables)
    w = F.lag("expires_at").over(__import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("ip").orderBy("issued_at"))
    assert tokens.withColumn("_prev", w).filter(F.col("_prev") > F.col("issued_at")).count() == 0
    answers = token_jobs.answer_token_requests(spark, tables)
    live = answers.filter("status = 200").alias("a").join(
        tokens.alias("t"),
        (F.col("a.ip") == F.col("t.ip")) & (F.col("t.issued_at") <= F.col("a.received_at"))
        & (F.col("a.received_at") < F.col("t.expires_at")),
    )
    assert live.filter(F.col("a.token") != F.col("t.token")).count() == 0
    assert live.count() == answers.filter("status = 200").count()
    assert answers.filter("status <> 200 and (token is not null or cache_hit is not null)").count() == 0


def test_incremental_equals_whole_run(spark, tables):
    from leadflow.plans import token_jobs

    cutoff = token_jobs.INCREMENTAL_CUTOFF
    second = {tuple(r) for r in token_jobs.issue_tokens_incremental(spark, tables).collect()}
    whole = {
        tuple(r) for r in token_jobs.tokens_table(spark, tables)
        .filter(F.col("issued_at") >= ntz_literal(cutoff)).collect()
    }
    assert second == whole and whole


def test_active_tokens_one_per_ip(spark, tables):
    from leadflow.plans import token_jobs

    active = token_jobs.active_tokens(spark, tables)
    assert active.count() == active.select("ip").distinct().count()
    assert all(r["cache_key"] == f"fbsl-{r['ip']}-token" for r in active.collect())


def _valid(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, ip string, received_at timestamp_ntz, client_timestamp string")


def test_ties_and_exact_expiry(spark):
    day = dt.timedelta(hours=24)
    rows = [
        (5, "a", T0, "x"), (3, "a", T0, "y"),            # same instant: seq 3 first
        (7, "a", T0 + day, "z"),                          # exactly at expiry: issues
        (8, "a", T0 + day, "w"),                          # same instant: hit
        (9, "a", T0 + 2 * day - dt.timedelta(microseconds=1), "v"),  # still live
        (1, "b", T0 + dt.timedelta(hours=3), "u"),
    ]
    chain = {r["seq"]: r for r in tok.token_chain(_valid(spark, rows)).collect()}
    assert {s for s, r in chain.items() if r["issues"]} == {3, 7, 1}
    assert chain[5]["issuer_seq"] == 3 and chain[8]["issuer_seq"] == 7 and chain[9]["issuer_seq"] == 7


def fold_tokens(rows, lifetime, stored):
    """Every request's (issued_at, expires_at, issuer) by one ordered pass per IP."""
    live = {ip: (issued, expires, seq) for ip, issued, expires, seq in stored}
    out = {}
    for seq, ip, at, _ in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if ip not in live or at >= live[ip][1]:
            live[ip] = (at, at + lifetime, seq)
        out[seq] = live[ip]
    return out


@pytest.mark.parametrize("stored_hours", [0, 24, 72])
def test_every_request_is_answered_also_by_stored_tokens_of_another_lifetime(spark, stored_hours):
    rng = random.Random(stored_hours)
    rows = [(k, f"10.0.0.{rng.randrange(4)}", T0 + dt.timedelta(minutes=rng.randrange(20_000)), f"t{k}") for k in range(600)]
    stored = [("10.0.0.1", T0 - dt.timedelta(hours=1), T0 + dt.timedelta(hours=stored_hours - 1), 9001)] if stored_hours else []
    prior = spark.createDataFrame(
        [(ip, "stored token", issued, expires, seq) for ip, issued, expires, seq in stored],
        "ip string, token string, issued_at timestamp_ntz, expires_at timestamp_ntz, seq bigint",
    )
    got = tok.token_chain(_valid(spark, rows), ttl_hours=24, prior=prior).collect()
    assert len(got) == len(rows)
    assert {r.seq: (r.issued_at, r.expires_at, r.issuer_seq) for r in got} == fold_tokens(rows, dt.timedelta(hours=24), stored)
    assert all((r.token == "stored token") == (r.issuer_seq == 9001) and r.issues == (r.issuer_seq == r.seq) for r in got)


def independent_validation(body):
    """The validation rules written out again with json and str only."""
    if body is None:
        return 400, None, None
    try:
        pairs = json.loads(body, object_pairs_hook=lambda kv: ("obj", kv),
                           parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return 400, None, None
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return 400, None, None
    last = {}
    for name, value in pairs[1]:
        if name.lower() in ("ip", "timestamp"):
            last[name.lower()] = value
    out = {}
    for name in ("ip", "timestamp"):
        value = last.get(name)
        if isinstance(value, (bool, list, tuple)):
            return 400, None, None
        if isinstance(value, (int, float)):
            value = None  # numbers are checked through their text below
        out[name] = value
    raw = {}
    for name, value in pairs[1]:
        if name.lower() in ("ip", "timestamp") and isinstance(value, (int, float)) and not isinstance(value, bool):
            raw[name.lower()] = True
    ip = out["ip"].strip() if isinstance(out["ip"], str) else None
    ts = out["timestamp"]
    if any(raw.get(n) and not isinstance(last.get(n), str) for n in raw):
        return None  # numeric members: text form checked elsewhere
    if not ip or not ts:
        return 417, ip, ts
    return 200, ip, ts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_matches_independent_rules(spark, data_root, scale):
    from leadflow.plans import token_jobs

    path = f"{data_root}/{scale}/token_requests.parquet"
    bodies = {r["seq"]: r["body"] for r in pq.read_table(path).to_pylist()}
    got = {r["seq"]: r for r in token_jobs.validated_requests(spark, f"{data_root}/{scale}").collect()}
    assert got.keys() == bodies.keys()
    checked = 0
    for seq, body in bodies.items():
        want = independent_validation(body)
        if want is None:
            continue
        checked += 1
        status, ip, ts = want
        assert got[seq]["status"] == status, body
        if status != 400:
            assert (got[seq]["ip"] or None, got[seq]["client_timestamp"] or None) == (ip or None, ts or None), body
    assert checked > 0.9 * len(bodies)
