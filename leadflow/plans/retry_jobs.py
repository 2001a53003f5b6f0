"""Tracking-table jobs and the retry pass over the recorded tables.

The recorded ``retry_responses`` table stands in for the intake endpoint: the
call for a request id returns its recorded row. Jobs that write keep their
outputs in a fresh folder of the session's workspace.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions.ordering import with_global_position
from leadflow.functions.time import micros_between, ntz_literal
from leadflow.operators import envelopes as env
from leadflow.operators import retry as rt
from leadflow.operators import tracking as trk
from leadflow.operators.delivery import RecordedTransport, resubmit_leads as post_payloads
from leadflow.plans import failure_queue as fq
from leadflow.plans.retry import (
    new_tracking_store,
    retry_requests,
    run_retry_pass,
    run_retry_service,
    settle,
)
from leadflow.plans.settings import REPLAY_NOW
from leadflow.sources.tables import read_table
from leadflow.sources.workspace import new_run_dir, persist


# Reference SQL (standard SQL over a view named lead_tracking) for the
# tracking reports below; the tests run it in DuckDB and compare.
ELIGIBLE_RETRIES_SQL = """
SELECT request_id, retry_count, last_retry_status, create_ts
FROM lead_tracking
WHERE retry_count < 4 AND last_retry_status <> 'Success'
"""

EXHAUSTED_REQUESTS_SQL = """
SELECT request_id, retry_count, last_retry_status, last_response, updated_ts
FROM lead_tracking
WHERE retry_count >= 4 AND last_retry_status IS NOT NULL AND last_retry_status <> 'Success'
"""

RECENT_REQUESTS_SQL = """
SELECT request_id, retry_count, last_retry_status, last_response, create_ts, updated_ts,
       row_number() OVER (ORDER BY create_ts DESC, request_id ASC, updated_ts DESC,
                          retry_count ASC NULLS FIRST, last_retry_status ASC NULLS FIRST,
                          last_response ASC NULLS FIRST) AS position
FROM lead_tracking
ORDER BY position
LIMIT 10
"""

RETRY_ORDER_SQL = """
SELECT request_id, retry_count, last_retry_status, create_ts,
       row_number() OVER (ORDER BY create_ts, request_id, retry_count,
                          last_retry_status ASC NULLS FIRST) AS position
FROM lead_tracking
WHERE retry_count < 4 AND last_retry_status <> 'Success'
"""

TRACKING_STATUS_SUMMARY_SQL = """
SELECT retry_count, last_retry_status, count(*) AS rows,
       coalesce(retry_count < 4 AND last_retry_status <> 'Success', false) AS eligible
FROM lead_tracking
GROUP BY retry_count, last_retry_status
"""

VALIDATE_TRACKING_SQL = """
WITH t AS (
  SELECT *, count(*) OVER (PARTITION BY request_id) AS copies FROM lead_tracking
)
SELECT request_id, create_ts, 'duplicate_id' AS rule FROM t WHERE copies > 1
UNION ALL SELECT request_id, create_ts, 'null_count' FROM t WHERE retry_count IS NULL
UNION ALL SELECT request_id, create_ts, 'null_status' FROM t WHERE last_retry_status IS NULL
UNION ALL SELECT request_id, create_ts, 'count_out_of_range' FROM t
  WHERE retry_count IS NOT NULL AND retry_count NOT BETWEEN 0 AND 4
UNION ALL SELECT request_id, create_ts, 'unknown_status' FROM t
  WHERE last_retry_status IS NOT NULL AND last_retry_status NOT IN ('', 'Success', 'Empty', 'Failure')
UNION ALL SELECT request_id, create_ts, 'status_count_mismatch' FROM t
  WHERE (retry_count = 0 AND last_retry_status <> '') OR (retry_count > 0 AND last_retry_status = '')
UNION ALL SELECT request_id, create_ts, 'time_order' FROM t WHERE updated_ts < create_ts
"""


class PassInterrupted(Exception):
    """Raised to stop a pass between its attempt log and its snapshot."""


def _tracking(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "lead_tracking")


def _recorded_endpoint(spark, tables_dir) -> RecordedTransport:
    return RecordedTransport(read_table(spark, tables_dir, "retry_responses"), "request_id")


def _registered(spark, tables_dir, now=REPLAY_NOW) -> DataFrame:
    ids = fq.distinct_request_ids(spark, tables_dir)
    return trk.register_requests(_tracking(spark, tables_dir), ids, now)


def _start_pass(spark, tables_dir, name):
    run = new_run_dir(spark, name)
    leads = persist(env.extract_leads(fq.scan_queue(spark, tables_dir)), f"{run}/leads")
    store = new_tracking_store(spark, f"{run}/tracking", _tracking(spark, tables_dir))
    return run, leads, store


def eligible_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.eligible_retries(_tracking(spark, tables_dir))


def exhausted_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.exhausted_requests(_tracking(spark, tables_dir))


def recent_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.recent_requests(_tracking(spark, tables_dir))


def retry_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog oldest first, numbered in parallel (no single-task window)."""
    eligible = trk.eligible_retries(_tracking(spark, tables_dir))
    order = [
        F.col("create_ts").asc(),
        F.col("request_id").asc(),
        F.col("retry_count").asc(),
        F.col("last_retry_status").asc_nulls_first(),
    ]
    return with_global_position(eligible, order).select(
        "request_id", "retry_count", "last_retry_status", "create_ts", "position"
    )


def validate_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.validate_tracking(_tracking(spark, tables_dir))


def tracking_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.status_summary(_tracking(spark, tables_dir))


def new_request_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.new_request_ids(_tracking(spark, tables_dir), fq.distinct_request_ids(spark, tables_dir))


def tracking_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the store, save lead_tracking as a snapshot and read it back."""
    store = new_tracking_store(spark, new_run_dir(spark, "tracking"))
    store.read()  # first use: an empty typed table
    store.save(_tracking(spark, tables_dir))
    return store.read()


def register_requests(spark: SparkSession, tables_dir: str, now=REPLAY_NOW) -> DataFrame:
    """Insert unseen queued ids and save the new table as one complete snapshot."""
    store = new_tracking_store(spark, new_run_dir(spark, "register"))
    store.save(_registered(spark, tables_dir, now))
    return store.read()


def classify_retry_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.classify_retry_results(read_table(spark, tables_dir, "retry_responses"))


def apply_retry_results(spark: SparkSession, tables_dir: str, now=REPLAY_NOW) -> DataFrame:
    """Record every classified response in the tracking table as one snapshot."""
    results = classify_retry_results(spark, tables_dir)
    store = new_tracking_store(spark, new_run_dir(spark, "apply"))
    store.save(trk.apply_retry_results(_tracking(spark, tables_dir), results, now))
    return store.read()


def _backlog(spark, tables_dir, now=REPLAY_NOW):
    return trk.retry_backlog(_tracking(spark, tables_dir), fq.latest_payloads(spark, tables_dir), now)


def attach_payloads(spark: SparkSession, tables_dir: str, now=REPLAY_NOW) -> DataFrame:
    """Ids due for an attempt, newly queued ones included, with their latest lead."""
    return _backlog(spark, tables_dir, now).where("has_lead").drop("has_lead")


def orphaned_requests(spark: SparkSession, tables_dir: str, now=REPLAY_NOW) -> DataFrame:
    """Ids due for an attempt whose lead is gone from the queue."""
    return _backlog(spark, tables_dir, now).where("NOT has_lead").drop("has_lead", "lead_data")


def retry_backlog_age(spark: SparkSession, tables_dir: str, now=REPLAY_NOW) -> DataFrame:
    """Eligible ids by whole days since registration, split into with-lead and orphan."""
    micros = micros_between(F.col("create_ts"), ntz_literal(now))
    return (
        _backlog(spark, tables_dir, now)
        .groupBy(F.floor(micros / 86_400_000_000).cast("int").alias("age_days"))
        .agg(
            F.count(F.lit(1)).alias("eligible"),
            F.count_if("has_lead").alias("with_payload"),
            F.count_if(~F.col("has_lead")).alias("orphans"),
        )
    )


def retry_cycle(spark: SparkSession, tables_dir: str, now=REPLAY_NOW) -> DataFrame:
    """One full pass; returns the tracking snapshot it saved."""
    _, leads, store = _start_pass(spark, tables_dir, "retry-cycle")
    return run_retry_pass(leads, store, _recorded_endpoint(spark, tables_dir), now).tracking


def retry_attempts(spark: SparkSession, tables_dir: str, now=REPLAY_NOW) -> DataFrame:
    """The attempt log persisted by one pass."""
    _, leads, store = _start_pass(spark, tables_dir, "retry-cycle")
    return run_retry_pass(leads, store, _recorded_endpoint(spark, tables_dir), now).attempts


def run_summary(spark: SparkSession, tables_dir: str, now=REPLAY_NOW) -> DataFrame:
    _, leads, store = _start_pass(spark, tables_dir, "retry-cycle")
    return run_retry_pass(leads, store, _recorded_endpoint(spark, tables_dir), now).summary


class _RefusingTransport:
    """A transport for resumed passes: any call is an error."""

    def send(self, requests, key, body):
        raise RuntimeError("a resumed pass must not call the endpoint again")


def retry_cycle_resume(spark: SparkSession, tables_dir: str, now=REPLAY_NOW) -> DataFrame:
    """Stop a pass after its attempt log, leave an unfinished snapshot, resume it.

    The resumed pass reads the last complete snapshot, reuses the committed
    attempt log and calls nothing.
    """
    _, leads, store = _start_pass(spark, tables_dir, "retry-resume")

    def stop_while_saving(updated, version):
        store.write_uncommitted(updated, "snapshot", version)
        raise PassInterrupted(version)

    try:
        run_retry_pass(
            leads, store, _recorded_endpoint(spark, tables_dir), now, after_log=stop_while_saving
        )
    except PassInterrupted:
        pass
    return run_retry_pass(leads, store, _RefusingTransport(), now).tracking


def retry_until_settled(spark: SparkSession, tables_dir: str, now=REPLAY_NOW) -> DataFrame:
    _, leads, store = _start_pass(spark, tables_dir, "retry-settle")
    return settle(leads, store, _recorded_endpoint(spark, tables_dir), now).tracking


def resubmit_leads(spark: SparkSession, tables_dir: str, now=REPLAY_NOW) -> DataFrame:
    """Post the pass's payloads once to the recorded endpoint; answers persisted."""
    run, leads, store = _start_pass(spark, tables_dir, "resubmit")
    tracking = trk.register_requests(store.read(), env.distinct_request_ids(leads), now)
    payloads = env.latest_payloads(leads)
    work = trk.attach_payloads(trk.eligible_retries(tracking), payloads)
    requests = retry_requests(work)
    return post_payloads(requests, _recorded_endpoint(spark, tables_dir), f"{run}/responses")


def retry_outcomes_by_attempt(spark: SparkSession, tables_dir: str, now=REPLAY_NOW) -> DataFrame:
    """Outcomes of one retry pass by attempt number.

    Shows whether later attempts still succeed, which is what the attempt
    limit should be tuned on. One row per (attempt, status) with its count and
    its share of the attempts with that number.
    """
    attempts = retry_attempts(spark, tables_dir, now)
    counts = attempts.groupBy("attempt", "last_retry_status").agg(F.count(F.lit(1)).alias("requests"))
    per_attempt = F.sum("requests").over(Window.partitionBy("attempt"))
    return counts.withColumn("share", (F.col("requests") / per_attempt).cast("double"))


#: When the recorded weeks' scheduled runs take place.
SERVICE_RUNS = [dt.datetime(2025, 3, day) for day in (10, 17, 24, 31)]


def retry_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracking table after weekly runs over a queue that grows in between."""
    queue = fq.scan_queue(spark, tables_dir)
    root = new_run_dir(spark, "retry-service")
    for now in SERVICE_RUNS:
        arrived = queue.where(F.col("timestamp") < F.timestamp_seconds(F.lit(int(now.replace(tzinfo=dt.timezone.utc).timestamp()))))
        done = run_retry_service(spark, arrived, root, _recorded_endpoint(spark, tables_dir), now)
    return done.tracking
