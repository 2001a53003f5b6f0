"""Reports over time, against plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from leadflow.plans import failure_queue, history, intake_jobs, retry_jobs


def table(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def test_transitions(spark, tables):
    rows = table(tables, "tracking_history")
    at = defaultdict(dict)
    for r in rows:
        at[r["snapshot_at"]][r["request_id"]] = (r["last_retry_status"], r["retry_count"])
    times, want, retried = sorted(at), Counter(), Counter()
    for before, now in zip(times, times[1:]):
        for request, (status, count) in at[now].items():
            old_status, old_count = at[before].get(request, ("", 0))
            want[now, old_status, status] += 1
            retried[now, old_status, status] += count is not None and old_count is not None and count > old_count
    got = history.retry_outcome_transitions(spark, tables).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (n, retried[k]) for k, n in want.items()}


def test_latency(spark, tables):
    answered = {r["seq"]: r["answered_at"] for r in table(tables, "delivery_calls") if r["attempt"] == 1}
    days = defaultdict(list)
    for r in intake_jobs.authorize_submissions(spark, tables).collect():
        if r.auth_result in ("ok", "retry_bypass"):
            end = answered.get(r.seq)
            days[r.received_at.date()].append(None if end is None else (end - r.received_at) // dt.timedelta(milliseconds=1))
    for r in history.delivery_latency_daily(spark, tables).collect():
        own = days.pop(r.day)
        known = sorted(x for x in own if x is not None)
        quantiles = [known[max(0, math.ceil(p * len(known) / 100) - 1)] if known else None for p in (50, 90, 99, 100)]
        assert tuple(r)[1:] == (len(own), len(known), *quantiles)
    assert not days


def test_lag(spark, tables):
    created = {}
    for r in table(tables, "lead_tracking"):
        created[r["request_id"]] = min(created.get(r["request_id"], r["create_ts"]), r["create_ts"])
    messages = defaultdict(list)
    for r in failure_queue.extract_leads(spark, tables).selectExpr("partition", "request_id", "unix_micros(timestamp) AS us").collect():
        messages[r.partition].append((dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r.us), r.request_id))
    got = history.queue_lag(spark, tables).selectExpr("*", "unix_micros(oldest_timestamp) AS us").collect()
    assert len(got) == 672 * len({(r["topic"], r["partition"]) for r in table(tables, "lead_queue")})
    for r in got[::37]:
        waiting = [t for t, i in messages[r.partition] if t < r.hour and not (i in created and created[i] < r.hour)]
        oldest = None if r.us is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r.us)
        assert (r.waiting, oldest) == (len(waiting), min(waiting, default=None))


def test_weekly_runs_continue_from_each_other(spark, tables):
    first = {}
    for r in failure_queue.extract_leads(spark, tables).selectExpr("request_id", "unix_micros(timestamp) AS us").collect():
        sent = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r.us)
        runs = [now for now in retry_jobs.SERVICE_RUNS if sent < now]
        if runs:
            first[r.request_id] = min(first.get(r.request_id, runs[0]), runs[0])
    answers = {r["request_id"] for r in table(tables, "retry_responses")}
    rows = retry_jobs.retry_service(spark, tables).collect()
    assert {r.request_id: r.create_ts for r in rows} == first and len(rows) == len(first)
    for r in rows:
        runs = [now for now in retry_jobs.SERVICE_RUNS if now >= r.create_ts]
        if r.request_id not in answers:
            assert (r.retry_count, r.last_retry_status, r.updated_ts) == (0, "", r.create_ts)
        else:
            count = 1 if r.last_retry_status == "Success" else len(runs)
            assert (r.retry_count, r.updated_ts) == (count, runs[count - 1])
