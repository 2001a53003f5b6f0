"""Reports checked against plain Python over the same rows, and their laws."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadflow.plans import intake_jobs, reports, retry_jobs, token_jobs


@pytest.fixture(scope="module")
def tables01(data_root):
    return f"{data_root}/sf0.01"


def test_stale_token_rejections_brute_force(spark, tables01):
    tokens = token_jobs.tokens_table(spark, tables01).collect()
    by_token = defaultdict(list)
    for t in tokens:
        by_token[t["token"]].append(t)
    auth = intake_jobs.authorized(spark, tables01, keep=["auth_token"]).filter("auth_result = 'bad_token'").collect()
    expect = {}
    for r in auth:
        issued = by_token.get(r["auth_token"], [])
        expired = [t["expires_at"] for t in issued if t["ip"] == r["client_ip"] and t["expires_at"] <= r["received_at"]]
        if expired:
            secs = int((r["received_at"] - max(expired)).total_seconds() // 1)
            expect[r["seq"]] = ("expired", secs)
        elif any(t["ip"] != r["client_ip"] for t in issued):
            expect[r["seq"]] = ("other_ip", None)
        else:
            expect[r["seq"]] = ("unknown", None)
    got = {r["seq"]: (r["cause"], r["expired_seconds"]) for r in reports.stale_token_rejections(spark, tables01).collect()}
    assert got == expect
    assert Counter(c for c, _ in got.values())["expired"] > 0


def test_top_clients_brute_force(spark, tables01):
    ips = [r["client_ip"] for r in intake_jobs.decode_client_ids(spark, tables01).collect() if r["client_ip"] is not None]
    counts = Counter(ips)
    expect = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = reports.top_clients(spark, tables01).orderBy("rank").collect()
    assert [(r["ip"], r["submissions"], r["rank"]) for r in got] == [(ip, n, i + 1) for i, (ip, n) in enumerate(expect)]


def test_token_report_laws(spark, tables01):
    daily = reports.token_hit_rate_daily(spark, tables01).collect()
    answers = token_jobs.answer_token_requests(spark, tables01)
    assert sum(r["requests"] for r in daily) == answers.count()
    for r in daily:
        assert r["ok"] == r["issued"] + r["hits"]
        assert r["requests"] == r["ok"] + r["invalid_json"] + r["missing_fields"]
    usage = reports.token_usage(spark, tables01)
    oks = intake_jobs.authorized(spark, tables01).filter("auth_result = 'ok'").count()
    assert usage.agg(F.sum("ok_submissions")).first()[0] == oks
    assert usage.count() == token_jobs.tokens_table(spark, tables01).count()


def test_activity_and_outcome_laws(spark, tables01):
    routes = intake_jobs.route_submissions(spark, tables01)
    daily = reports.delivery_outcomes_daily(spark, tables01)
    assert daily.agg(F.sum("submissions")).first()[0] == routes.count()
    activity = reports.client_activity(spark, tables01)
    decoded = intake_jobs.decode_client_ids(spark, tables01).filter("client_ip is not null").count()
    assert activity.agg(F.sum("submissions")).first()[0] == decoded
    assert activity.count() == activity.select("ip").distinct().count()
    errors = reports.downstream_error_summary(spark, tables01).collect()
    assert abs(sum(r["share"] for r in errors) - 1.0) < 1e-9
    accepted = routes.filter(F.col("auth_result").isin("ok", "retry_bypass")).count()
    assert sum(r["calls"] for r in errors) == accepted
    sources = reports.leads_by_source_daily(spark, tables01)
    assert sources.agg(F.sum("leads")).first()[0] == routes.filter(F.col("route").isin("delivered", "queued")).count()


def _kind(text):
    """Strict JSON by Python's reader, which takes NaN and Infinity unless told not to."""
    if text is None or not text.strip():
        return "missing"
    try:
        value = json.loads(text, parse_constant=lambda name: int(name))
    except ValueError:
        return "malformed"
    return "object" if isinstance(value, dict) else "not_object"


def test_invalid_bodies_brute_force(spark, tables01):
    subs = {r["seq"]: r for r in pq.read_table(f"{tables01}/submissions.parquet").to_pylist()}
    expect = {}
    for seq, r in subs.items():
        kind = _kind(r["body"])
        if kind != "object":
            expect[seq] = (kind, None if r["body"] is None else len(r["body"]))
    got = {r["seq"]: (r["kind"], r["length"]) for r in reports.invalid_lead_bodies(spark, tables01).collect()}
    assert got == expect


def test_estimates_within_tolerance(spark, tables01):
    valid = token_jobs.validated_requests(spark, tables01).filter("status = 200")
    exact = {r["day"]: r["n"] for r in valid.groupBy(F.to_date("received_at").alias("day")).agg(F.count_distinct("ip").alias("n")).collect()}
    for r in reports.approx_distinct_clients_daily(spark, tables01).collect():
        assert abs(r["clients_estimate"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]
    from leadflow.plans import failure_queue

    ids = failure_queue.distinct_request_ids(spark, tables01).count()
    est = failure_queue.approx_distinct_queue_requests(spark, tables01).first()[0]
    assert abs(est - ids) <= 0.02 * ids


def test_backlog_age_law(spark, tables01):
    for r in retry_jobs.retry_backlog_age(spark, tables01).collect():
        assert r["eligible"] == r["with_payload"] + r["orphans"]


def test_backlog_age_is_floor_of_exact_days(spark, tables01):
    registered = retry_jobs.register_requests(spark, tables01).collect()
    now = retry_jobs.REPLAY_NOW
    eligible = {}
    for r in registered:
        if r["retry_count"] is not None and r["last_retry_status"] is not None and r["retry_count"] < 4 \
                and r["last_retry_status"] != "Success":
            eligible[r["request_id"]] = min(eligible.get(r["request_id"], r["create_ts"]), r["create_ts"])
    expect = Counter(int((now - ts).total_seconds() // 86400) for ts in eligible.values())
    got = {r["age_days"]: r["eligible"] for r in retry_jobs.retry_backlog_age(spark, tables01).collect()}
    assert got == dict(expect)


def test_added_operational_reports(spark, tables01):
    from leadflow.plans import failure_queue

    by_attempt = retry_jobs.retry_outcomes_by_attempt(spark, tables01).collect()
    attempts = retry_jobs.retry_attempts(spark, tables01).count()
    assert sum(r["requests"] for r in by_attempt) == attempts
    for n in {r["attempt"] for r in by_attempt}:
        assert abs(sum(r["share"] for r in by_attempt if r["attempt"] == n) - 1) < 1e-9
    lag = failure_queue.queue_registration_lag(spark, tables01).collect()
    new_ids = retry_jobs.new_request_ids(spark, tables01).count()
    assert sum(r["request_ids"] for r in lag) >= new_ids
    leads = failure_queue.extract_leads(spark, tables01)
    tracked = spark.read.parquet(f"{tables01}/lead_tracking.parquet").select("request_id")
    assert sum(r["messages"] for r in lag) == leads.join(tracked, "request_id", "left_anti").count()
