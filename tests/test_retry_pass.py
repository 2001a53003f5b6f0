"""Laws of the retry pass over the recorded tables."""

import datetime as dt

import pytest

from leadflow.plans import retry_jobs
from leadflow.plans.retry import run_retry_pass, settle
from leadflow.sources.tables import read_table


class CountingTransport:
    """Wraps a transport and counts the rows it is asked to send."""

    def __init__(self, inner):
        self.inner = inner
        self.sent = 0

    def send(self, requests, key, body):
        self.sent += requests.count()
        return self.inner.send(requests, key, body)


@pytest.fixture(scope="module")
def cycle(spark, tables):
    run, leads, store = retry_jobs._start_pass(spark, tables, "test-pass")
    endpoint = CountingTransport(retry_jobs._recorded_endpoint(spark, tables))
    done = run_retry_pass(leads, store, endpoint, retry_jobs.REPLAY_NOW)
    return done, endpoint, leads, store


def test_pass_laws(spark, tables, cycle):
    done, endpoint, _, _ = cycle
    s = done.summary.first()
    assert s["eligible"] >= s["attempted"] + s["orphans"]
    assert s["success"] + s["empty"] + s["failure"] == s["attempted"]
    assert s["attempted"] == done.attempts.count()
    registered = retry_jobs.register_requests(spark, tables)
    assert done.tracking.count() == registered.count()
    before = {r["request_id"]: r for r in registered.collect()}
    attempted = {r["request_id"]: r for r in done.attempts.collect()}
    for rid, r in attempted.items():
        b = before[rid]
        assert b["last_retry_status"] != "Success" and b["retry_count"] < 4
    rows = done.tracking.collect()
    for r in rows:
        if r["request_id"] in attempted:
            assert r["updated_ts"] == retry_jobs.REPLAY_NOW
            assert r["last_retry_status"] == attempted[r["request_id"]]["last_retry_status"]
    orphan_ids = {r["request_id"] for r in done.orphans.collect()}
    assert not orphan_ids & set(attempted)


def test_resume_matches_uninterrupted(spark, tables, cycle):
    done, _, _, _ = cycle
    resumed = retry_jobs.retry_cycle_resume(spark, tables)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, done.tracking.collect()))


def brute_force_settle(registered, leads, results, start):
    """Plain Python passes: attempt eligible ids that have a lead and a response."""
    rows = [dict(r.asDict()) for r in registered]
    k = 0
    while True:
        now = start + dt.timedelta(hours=k)
        eligible = {
            r["request_id"] for r in rows
            if r["retry_count"] is not None and r["last_retry_status"] is not None
            and r["retry_count"] < 4 and r["last_retry_status"] != "Success"
        }
        attempted = eligible & leads & set(results)
        if not attempted:
            return rows
        for r in rows:
            if r["request_id"] in attempted:
                res = results[r["request_id"]]
                if r["retry_count"] is not None:
                    r["retry_count"] += 1
                r["last_retry_status"] = res["last_retry_status"]
                r["last_response"] = res["last_response"]
                r["updated_ts"] = now
        k += 1


def test_settled_table_matches_brute_force(spark, tables):
    settled = retry_jobs.retry_until_settled(spark, tables).collect()
    registered = retry_jobs.register_requests(spark, tables).collect()
    results = {r["request_id"]: r for r in retry_jobs.classify_retry_results(spark, tables).collect()}
    leads = {r["request_id"] for r in retry_jobs.fq.latest_payloads(spark, tables).collect()}
    expect = brute_force_settle(registered, leads, results, retry_jobs.REPLAY_NOW)
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    got = sorted((tuple(r) for r in settled), key=key)
    want = sorted((tuple(r.values()) for r in expect), key=key)
    assert got == want


def test_all_passes_read_the_leads_once(spark, tables):
    _, leads, store = retry_jobs._start_pass(spark, tables, "test-settle")
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    done = settle(leads.mapInArrow(count, leads.schema), store, retry_jobs._recorded_endpoint(spark, tables), retry_jobs.REPLAY_NOW)
    assert done.version > 3 and read.value == leads.count()


def test_resubmit_returns_recording(spark, tables, cycle):
    done, _, _, _ = cycle
    got = retry_jobs.resubmit_leads(spark, tables)
    recorded = read_table(spark, tables, "retry_responses").dropDuplicates(["request_id"])
    assert got.count() == done.attempts.count()
    assert got.exceptAll(recorded.select(*got.columns)).count() == 0


def test_resume_sends_no_second_call(spark, tables):
    run, leads, store = retry_jobs._start_pass(spark, tables, "test-resume")
    first = CountingTransport(retry_jobs._recorded_endpoint(spark, tables))

    def stop_while_saving(updated, version):
        store.write_uncommitted(updated, "snapshot", version)
        raise retry_jobs.PassInterrupted(version)

    with pytest.raises(retry_jobs.PassInterrupted):
        run_retry_pass(leads, store, first, retry_jobs.REPLAY_NOW, after_log=stop_while_saving)
    assert store.latest_version() == 1  # the unfinished snapshot was never committed
    second = CountingTransport(retry_jobs._recorded_endpoint(spark, tables))
    done = run_retry_pass(leads, store, second, retry_jobs.REPLAY_NOW)
    assert second.sent == 0
    # One call per eligible id with a lead; the recorded endpoint answers the
    # ids it has, and exactly those are the attempts.
    work = retry_jobs.attach_payloads(spark, tables)
    assert first.sent == work.count()
    answered = work.join(read_table(spark, tables, "retry_responses").select("request_id").distinct(), "request_id")
    assert done.attempts.count() == answered.count()
