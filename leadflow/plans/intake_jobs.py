"""The intake job over recorded submissions.

The recorded ``delivery_responses`` table stands in for the downstream lead
API: the call for a submission seq returns its recorded row, including the
recorded failure to write the lead to the failure queue (``queue_error``).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import envelopes as env
from leadflow.operators import intake as itk
from leadflow.operators.delivery import RecordedTransport, deliver_leads as post_leads
from leadflow.plans.settings import (
    DEFAULT_SUCCESS_CODES,
    FAILURE_TOPIC,
    RETRY_PARAM,
    client_id_key,
)
from leadflow.plans.token_jobs import tokens_table
from leadflow.sources import queue as q
from leadflow.sources.tables import read_table
from leadflow.sources.workspace import new_run_dir, persist


# Reference SQL (over a view named delivery_responses) for
# classify_deliveries with the default success codes {100}.
CLASSIFY_DELIVERIES_SQL = """
SELECT seq,
       coalesce(error_kind IS NULL AND status_code = 100, false) AS is_success,
       CASE
         WHEN error_kind IS NULL AND status_code = 100 THEN ''
         WHEN error_kind = 'timeout' THEN 'Status code: 500, Response: Timeout Exception on calling API'
         WHEN error_kind = 'connection' THEN 'Status code: 500, Response: HttpRequest Exception on calling API'
         WHEN error_kind IS NOT NULL THEN coalesce(error, '')
         ELSE 'Status code: ' || coalesce(CAST(status_code AS VARCHAR), '') || ', Response: ' || coalesce(body, '')
       END AS detail
FROM delivery_responses
"""


@dataclass
class IntakeRun:
    outcomes: DataFrame
    auth: DataFrame
    deliveries: DataFrame
    envelopes: DataFrame
    queue_path: str


# Submission columns the authorisation step reads.
AUTH_COLUMNS = ["seq", "received_at", "query", "auth_token", "auth_id"]


def submissions(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Distinct submissions, projected to ``columns`` (default: all).

    Repeated rows of a seq are identical copies, so projecting first and then
    taking a plain distinct gives one row per seq: a hash aggregation reduced
    map-side, with no sort, that only reads and shuffles the columns needed
    (the large body column stays behind unless asked for).
    """
    df = read_table(spark, tables_dir, "submissions")
    if columns:
        df = df.select(*columns)
    return df.distinct()


def authorized(spark: SparkSession, tables_dir: str, keep=(), tokens: DataFrame = None) -> DataFrame:
    columns = AUTH_COLUMNS + [c for c in keep if c not in AUTH_COLUMNS]
    return itk.authorize_submissions(
        submissions(spark, tables_dir, columns),
        tokens if tokens is not None else tokens_table(spark, tables_dir),
        client_id_key(spark),
        RETRY_PARAM,
        keep=keep,
    )


def process(subs: DataFrame, tokens: DataFrame, transport, run_dir: str, *, key, param: str = RETRY_PARAM, **options) -> IntakeRun:
    """Authorise submissions, then do all that ``process_authorized`` does, with its ``options``."""
    return process_authorized(itk.authorize_submissions(subs, tokens, key, param, keep=["body"]), transport, run_dir, **options)


def process_authorized(
    auth: DataFrame,
    transport,
    run_dir: str,
    *,
    success_codes=DEFAULT_SUCCESS_CODES,
    queue_errors: DataFrame = None,
    topic: str = FAILURE_TOPIC,
    queue: str = None,
    queue_format: str = "parquet",
    queue_batch: str = None,
    bodies: DataFrame = None,
) -> IntakeRun:
    """Convert, deliver (once), route, and queue failed first attempts.

    ``auth`` is what ``authorize_submissions`` returns, with the ``body``, unless ``bodies`` has
    it (seq, body): then a body only moves where it is sent or queued. Every step that has
    an effect is persisted once under run_dir: the authorised rows, the call
    answers, the outcomes table and the envelopes, which are then appended to
    the failure queue at ``queue`` (by default the folder run_dir/queue), as the
    batch named ``queue_batch``, if it has a name.
    """
    # Authorisation feeds both delivery and routing: computed once.
    auth = persist(auth, f"{run_dir}/authorised")
    accepted = auth.filter(F.col("auth_result").isin(itk.ACCEPTED))
    if bodies is None:
        bodies = auth.select("seq", "body")
    else:
        accepted = accepted.select("seq").join(bodies, "seq")
    answers = post_leads(itk.render_lead_xml(accepted), transport, f"{run_dir}/delivery_answers")
    deliveries = itk.classify_deliveries(answers, success_codes)
    if queue_errors is not None:
        deliveries = deliveries.join(queue_errors.select("seq", "queue_error"), "seq", "left")
    outcomes = persist(itk.route_submissions(auth.drop("body"), deliveries), f"{run_dir}/outcomes")
    queued = outcomes.filter(F.col("route") == "queued").select("seq")
    envelopes = persist(
        env.build_envelopes(queued.join(bodies, "seq")),
        f"{run_dir}/envelopes",
    )
    queue_path = queue or f"{run_dir}/queue"
    q.publish_queue(envelopes, queue_path, topic=topic, format=queue_format, batch=queue_batch)
    return IntakeRun(outcomes, auth.drop("body"), answers, envelopes, queue_path)


def run_recorded(spark: SparkSession, tables_dir: str, queue: str = None) -> IntakeRun:
    recorded = read_table(spark, tables_dir, "delivery_responses")
    posted = read_table(spark, tables_dir, "submissions")
    # Copies of a submission get equal answers and meet after the token check, when rows are short.
    auth = itk.authorize_submissions(posted, tokens_table(spark, tables_dir), client_id_key(spark), RETRY_PARAM).distinct()
    return process_authorized(
        auth,
        RecordedTransport(recorded, "seq"),
        new_run_dir(spark, "intake"),
        queue_errors=recorded,
        queue=queue,
        bodies=posted.select("seq", "body").repartition("seq").dropDuplicates(["seq"]),
    )


def tag_retry_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itk.tag_retry_submissions(submissions(spark, tables_dir, ["seq", "query"]), RETRY_PARAM)


def decode_client_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itk.decode_client_ids(submissions(spark, tables_dir, ["seq", "auth_id"]), client_id_key(spark))


def client_id_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itk.client_id_failures(
        submissions(spark, tables_dir, ["seq", "received_at", "auth_id"]), client_id_key(spark)
    )


def authorize_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authorized(spark, tables_dir)


def render_lead_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itk.render_lead_xml(submissions(spark, tables_dir, ["seq", "body"]))


def classify_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itk.classify_deliveries(
        read_table(spark, tables_dir, "delivery_responses"), DEFAULT_SUCCESS_CODES
    )


def build_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.build_envelopes(submissions(spark, tables_dir, ["seq", "body"]))


def route_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes without side effects: recorded answers joined by seq."""
    recorded = read_table(spark, tables_dir, "delivery_responses")
    deliveries = itk.classify_deliveries(recorded, DEFAULT_SUCCESS_CODES, keep=["queue_error"])
    return itk.route_submissions(authorized(spark, tables_dir), deliveries)


def process_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_recorded(spark, tables_dir).outcomes


def failure_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_recorded(spark, tables_dir).envelopes


def deliver_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_recorded(spark, tables_dir).deliveries


def publish_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages the intake run appended, read back from the queue."""
    run = run_recorded(spark, tables_dir)
    return q.read_queue(spark, run.queue_path, topic=FAILURE_TOPIC).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )
