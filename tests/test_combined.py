"""Intake and retry over one queue, against a plain Python replay of the recorded calls."""

import pyarrow.parquet as pq
import pytest

from leadflow.plans import combined, intake_jobs
from tests.test_plans import plan


def table(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def replay(spark, tables):
    """The rows of the combined run, and per seq all recorded answers by attempt."""
    answers = {}
    for row in table(tables, "delivery_calls"):
        if row["attempt"] > 1:
            answers.setdefault(row["seq"], {})[row["attempt"]] = row
    for row in table(tables, "delivery_responses"):
        answers.setdefault(row["seq"], {})[1] = row
    return {r.seq: r for r in combined.intake_with_retries(spark, tables).collect()}, answers


def detail(row):
    if row["error_kind"] == "timeout":
        return "Status code: 500, Response: Timeout Exception on calling API"
    if row["error_kind"] == "connection":
        return "Status code: 500, Response: HttpRequest Exception on calling API"
    if row["error_kind"]:
        return row["error"] or ""
    return f"Status code: {row['status_code']}, Response: {row['body'] or ''}"


def taken(row):
    return row["error_kind"] is None and (row["status_code"] == 100 or 200 <= row["status_code"] <= 299)


def test_failed_leads_are_retried_until_delivered_or_out_of_attempts(spark, tables, replay):
    rows, answers = replay
    queued = {r.seq for r in intake_jobs.route_submissions(spark, tables).where("route = 'queued'").collect()}
    assert set(rows) == queued
    assert any(r.retry_count is None for r in rows.values()) and any(r.retry_count == 4 for r in rows.values())
    for seq, row in rows.items():
        if row.retry_count is None:
            assert (row.last_retry_status, row.last_response) == (None, None)
            continue
        want = (0, "", "")
        while want[0] < 4 and want[1] != "Success" and (answer := answers[seq].get(want[0] + 2)):
            if answer["error_kind"] is None and answer["status_code"] == 100:
                want = (want[0] + 1, "Success", "200: Lead received")
            else:
                want = (want[0] + 1, "Failure", f"525: {detail(answer)}"[:1000])
        assert tuple(row)[1:] == want


def test_lost_leads(spark, tables, replay):
    rows, answers = replay
    posted = {r["seq"]: r for r in table(tables, "submissions")}
    want = set()
    for seq, row in rows.items():
        calls = [answers[seq][k] for k in range(1, (row.retry_count or 0) + 2)]
        if row.retry_count in (None, 4) and not any(map(taken, calls)):
            cause = "unreadable" if row.retry_count is None else "exhausted"
            want.add((seq, posted[seq]["received_at"], cause, row.last_response, posted[seq]["body"]))
    got = [tuple(r) for r in combined.lost_leads(spark, tables).collect()]
    assert want and set(got) == want and len(got) == len(want)


def test_submissions_stay_in_place_while_lost_leads_are_looked_up(spark, tables):
    text = plan(combined.lost_leads(spark, tables))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_repeat_deliveries(spark, tables, replay):
    rows, answers = replay
    want = {}
    for seq, row in rows.items():
        calls = [answers[seq][k] for k in range(1, (row.retry_count or 0) + 2)]
        if sum(map(taken, calls)) > 1:
            want[seq] = (len(calls), sum(map(taken, calls)))
    got = combined.repeat_deliveries(spark, tables).collect()
    assert want and {r.seq: (r.calls, r.taken) for r in got} == want and len(got) == len(want)


def test_recorded_calls_move_once_to_be_counted(spark, tables):
    retried = spark.range(5000).selectExpr("id AS seq", "1 AS retry_count")
    text = plan(combined._calls_made(spark, tables, retried))
    moves = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moves) <= 2 and not any("taken" in line for line in moves)
