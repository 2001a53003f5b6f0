"""The retry pass: register queued failures, resubmit eligible leads, record outcomes.

One pass reads the failure queue once, extends the tracking table with ids it
has not seen, selects the eligible requests, resubmits each with its latest
lead, persists the attempt log, and saves the updated tracking table as one
complete snapshot. A pass that stopped after its attempt log was committed
resumes from that log without calling the endpoint again.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.operators import envelopes as env
from leadflow.operators import retry as rt
from leadflow.operators import tracking as trk
from leadflow.sources.snapshots import SnapshotStore
from leadflow.sources.workspace import new_run_dir, persist

REQUESTS, ANSWERS, ATTEMPTS = "requests", "answers", "attempts"
REQUEST_SCHEMA = "request_id string, attempt int, payload string"
LOG_SCHEMA = "request_id string, attempt int, code int, last_retry_status string, last_response string"


@dataclass
class RetryPass:
    """What a pass did. ``log`` is its attempt log as saved, ``attempts`` the same with the payloads."""

    version: int
    tracking: DataFrame
    log: DataFrame
    attempts: DataFrame
    orphans: DataFrame
    summary: DataFrame


def run_summary(
    ids: DataFrame, fresh: DataFrame, eligible: DataFrame, orphans: DataFrame, attempts: DataFrame
) -> DataFrame:
    """One row of counts for a pass, computed in a single aggregation."""
    tagged = (
        ids.select(F.lit("seen").alias("k"), F.lit(None).cast("string").alias("s"))
        .unionByName(fresh.select(F.lit("registered").alias("k"), F.lit(None).cast("string").alias("s")))
        .unionByName(
            eligible.select("request_id").distinct().select(F.lit("eligible").alias("k"), F.lit(None).cast("string").alias("s"))
        )
        .unionByName(orphans.select(F.lit("orphan").alias("k"), F.lit(None).cast("string").alias("s")))
        .unionByName(attempts.select(F.lit("attempt").alias("k"), F.col("last_retry_status").alias("s")))
    )
    k, s = F.col("k"), F.col("s")
    return tagged.agg(
        F.count_if(k == "seen").alias("ids_seen"),
        F.count_if(k == "registered").alias("registered"),
        F.count_if(k == "eligible").alias("eligible"),
        F.count_if(k == "orphan").alias("orphans"),
        F.count_if(k == "attempt").alias("attempted"),
        F.count_if((k == "attempt") & (s == "Success")).alias("success"),
        F.count_if((k == "attempt") & (s == "Empty")).alias("empty"),
        F.count_if((k == "attempt") & (s == "Failure")).alias("failure"),
    )


def retry_requests(work: DataFrame) -> DataFrame:
    """What a pass posts: request_id, attempt number and the JSON payload."""
    attempt = (F.col("retry_count") + 1).cast("int").alias("attempt")
    return work.select("request_id", attempt, rt.payload_text().alias("payload"))


def run_retry_pass(
    leads: DataFrame,
    store: SnapshotStore,
    transport,
    now,
    *,
    max_retries: int = trk.MAX_RETRIES,
    after_log=None,
    registered: DataFrame = None,
) -> RetryPass:
    """One retry pass over a persisted leads table and the tracking store.

    ``leads`` must already be materialised (see ``ingest_leads``), so the
    queue is scanned once per pass. ``after_log`` is called with the updated
    tracking table after the attempt log is committed and before the snapshot
    is saved. A caller that still holds the latest snapshot, and knows that it has
    all ids of ``leads``, can pass it as ``registered``.
    """
    base = store.latest_version()
    target = 1 if base is None else base + 1
    tracking = store.read(base) if registered is None else registered
    ids = env.distinct_request_ids(leads)
    fresh = trk.new_request_ids(tracking, ids)
    if registered is None:
        registered = trk.register_requests(tracking, ids, now)
    eligible = trk.eligible_retries(registered, max_retries)
    payloads = env.latest_payloads(leads)
    work = trk.attach_payloads(eligible, payloads)
    orphans = trk.orphaned_requests(eligible, payloads)

    log = store.read_artifact(ATTEMPTS, target, LOG_SCHEMA)
    if log is None:
        # Requests and answers are saved before anything uses them, so a later step
        # that fails, here or in the next run, never posts a lead again.
        path = store.committed(ANSWERS, target)
        if path is None:
            requests = store.save_artifact(retry_requests(work), REQUESTS, target)
            store.save_artifact(transport.send(requests, "request_id", "payload"), ANSWERS, target)
            path = store.committed(ANSWERS, target)
        requests = store.read_artifact(REQUESTS, target, REQUEST_SCHEMA)
        # Dealt by id first, the answers need not move again for the join.
        results = rt.classify_retry_results(store.spark.read.parquet(path).repartition("request_id"))
        log = requests.join(results, "request_id").select("request_id", "attempt", "code", "last_retry_status", "last_response")
        log = store.save_artifact(log, ATTEMPTS, target)

    updated = trk.apply_retry_results(registered, log, now)
    if after_log is not None:
        after_log(updated, target)
    version = store.save(updated)
    payloads_sent = store.read_artifact(REQUESTS, target, REQUEST_SCHEMA).select("request_id", "payload")
    return RetryPass(
        version=version,
        tracking=store.read(version),
        log=log,
        attempts=log.join(payloads_sent, "request_id").select(
            "request_id", "attempt", "payload", "code", "last_retry_status", "last_response"
        ),
        orphans=orphans,
        summary=run_summary(ids, fresh, eligible, orphans, log),
    )


def settle(
    leads: DataFrame,
    store: SnapshotStore,
    transport,
    start,
    *,
    step=dt.timedelta(hours=1),
    max_retries: int = trk.MAX_RETRIES,
) -> RetryPass:
    """Repeat passes (clock start + k steps) until a pass attempts nothing.

    Each attempt raises a count towards max_retries or ends in Success, so the
    loop ends after at most max_retries + 1 passes.

    The latest leads and the tracking table stay cached, dealt by request id, so that
    a pass moves only what it attempts. ``leads`` is read once.
    """
    if isinstance(start, str):
        start = dt.datetime.fromisoformat(start)
    latest = env.latest_payloads(leads).cache()
    held = []

    def hold(updated, version):
        held.append(updated.cache())

    try:
        while True:
            now, registered = start + len(held) * step, held[-1] if held else None
            done = run_retry_pass(latest, store, transport, now, max_retries=max_retries, after_log=hold, registered=registered)
            if done.log.isEmpty():
                return done
            if len(held) > 1:
                held[-2].unpersist()
    finally:
        for table in [latest, *held]:
            table.unpersist()


def run_retry_service(spark: SparkSession, queue: DataFrame, store_root: str, transport, now) -> RetryPass:
    """One scheduled run: a pass over the queue, from the last run's tracking table.

    ``queue`` is what ``sources.queue.read_queue`` gives for the failure queue,
    ``store_root`` the folder of the tracking table, which the first run creates. A
    run that stopped half-way is completed by the next one.
    """
    leads = persist(env.extract_leads(queue), new_run_dir(spark, "retry-service-leads"))
    return run_retry_pass(leads, SnapshotStore(spark, store_root, schemas.TRACKING), transport, now)


def new_tracking_store(spark: SparkSession, root: str, seed: DataFrame = None) -> SnapshotStore:
    """A tracking store at root, optionally starting from a copy of seed."""
    store = SnapshotStore(spark, root, schemas.TRACKING)
    if seed is not None:
        store.save(seed)
    return store
