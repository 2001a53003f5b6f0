"""Intake and retry as one system over a shared failure queue, and what it leaves undone.

The intake job appends failed leads to a queue; the retry job reads that queue until
nothing is left to attempt. The recorded ``delivery_responses`` answer the intake's
downstream calls and ``delivery_calls`` those of the retries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import envelopes as env
from leadflow.operators import intake as itk
from leadflow.operators.tracking import MAX_RETRIES
from leadflow.plans import intake_jobs as ij
from leadflow.plans.retry import new_tracking_store, settle
from leadflow.plans.settings import DEFAULT_SUCCESS_CODES, FAILURE_TOPIC, REPLAY_NOW
from leadflow.sources.queue import read_queue
from leadflow.sources.tables import read_table
from leadflow.sources.workspace import new_run_dir, persist

ANSWER_COLUMNS = ["seq", "attempt", "status_code", "body", "error_kind", "error"]
LEAD_RECEIVED, RETRY_FAILED = 200, 525


class RecordedIntake:
    """The intake service in retry mode, over recorded downstream calls.

    The intake derives request ids from the seqs of submissions. Its own call is
    attempt 1 of a submission, so the first retry is attempt 2. A request whose call
    wasn't recorded gets no answer.
    """

    def __init__(self, calls: DataFrame):
        self.calls = calls.select(*ANSWER_COLUMNS)

    def send(self, requests: DataFrame, key: str, body: str) -> DataFrame:
        posted = requests.select(F.col(key).alias("request_id"), (F.col("attempt") + 1).alias("attempt"))
        # Of the recorded calls, only those with an attempt number of this pass have to move.
        numbers = F.broadcast(posted.select("attempt").distinct())
        calls = self.calls.join(numbers, "attempt", "left_semi").withColumn("request_id", env.request_id_of("seq"))
        made = posted.join(calls.repartition("request_id", "attempt").distinct(), ["request_id", "attempt"])
        results = itk.classify_deliveries(made, DEFAULT_SUCCESS_CODES, keep=["request_id"])
        message = F.when(F.col("is_success"), "Lead received").otherwise(F.col("detail"))
        return results.select(
            F.col("request_id").alias(key),
            F.when(F.col("is_success"), LEAD_RECEIVED).otherwise(RETRY_FAILED).alias("status_code"),
            F.to_json(F.struct(message.alias("message"))).alias("body"),
            F.lit(None).cast("string").alias("error_kind"),
            F.lit(None).cast("string").alias("error"),
        )


def intake_with_retries(spark: SparkSession, tables_dir: str, start=REPLAY_NOW) -> DataFrame:
    """Every lead that failed at first, as finally tracked.

    The tracked columns are NULL for a lead that the retry job can't read.
    """
    run_dir = new_run_dir(spark, "intake-with-retries")
    intake = ij.run_recorded(spark, tables_dir, queue=f"{run_dir}/failure-queue")
    leads = env.extract_leads(read_queue(spark, intake.queue_path, topic=FAILURE_TOPIC))
    endpoint = RecordedIntake(read_table(spark, tables_dir, "delivery_calls"))
    tracking = settle(leads, new_tracking_store(spark, f"{run_dir}/tracking"), endpoint, start).tracking
    return intake.envelopes.join(tracking, "request_id", "left").select("seq", "retry_count", "last_retry_status", "last_response")


def _taken() -> Column:
    """Whether the downstream API took the lead, whatever the service made of its answer."""
    code = F.col("status_code")
    return F.coalesce(F.col("error_kind").isNull() & ((code == 100) | code.between(200, 299)), F.lit(False))


def _calls_made(spark: SparkSession, tables_dir: str, retried: DataFrame) -> DataFrame:
    """Per lead of ``retried``: the calls made for it, and those that took it."""
    first = read_table(spark, tables_dir, "delivery_responses").select("seq", F.lit(1).alias("attempt"), _taken().alias("taken"))
    later = read_table(spark, tables_dir, "delivery_calls").where("attempt > 1").select("seq", "attempt", _taken().alias("taken"))
    last = retried.select("seq", (F.coalesce("retry_count", F.lit(0)) + 1).alias("last"))
    made = first.unionByName(later).repartition("seq").distinct().join(last, "seq").where("attempt <= last")
    return made.groupBy("seq").agg(F.count("*").cast("int").alias("calls"), F.count_if("taken").cast("int").alias("taken"))


def lost_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads that were never taken and won't be retried, with all that is needed to send them by hand."""
    retried = persist(intake_with_retries(spark, tables_dir), new_run_dir(spark, "retried-leads"))
    cause = F.when(F.col("retry_count").isNull(), "unreadable").when(F.col("retry_count") >= MAX_RETRIES, "exhausted")
    given_up = retried.select("seq", cause.alias("cause"), "last_response").where(F.col("cause").isNotNull())
    taken = _calls_made(spark, tables_dir, retried).where("taken > 0")
    # Written first, so that Spark knows how few they are before it moves any submissions.
    lost = persist(given_up.join(taken, "seq", "left_anti"), new_run_dir(spark, "lost-leads"))
    # Repeated submissions are copies; only those of lost leads are compared.
    posted = read_table(spark, tables_dir, "submissions").select("seq", "received_at", "body")
    posted = posted.join(lost.select("seq"), "seq", "left_semi")
    return posted.join(lost, "seq").distinct().select("seq", "received_at", "cause", "last_response", "body")


def repeat_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads that the downstream API took more than once, with the calls made for them."""
    retried = persist(intake_with_retries(spark, tables_dir), new_run_dir(spark, "retried-leads"))
    return _calls_made(spark, tables_dir, retried).where("taken > 1")
