"""Jobs over the failure queue: scanning, parsing, ingesting and profiling it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import envelopes as env
from leadflow.operators import retry as rt
from leadflow.plans.settings import FAILURE_TOPIC
from leadflow.sources import queue as q
from leadflow.sources.tables import table_path
from leadflow.sources.workspace import new_run_dir, persist


def scan_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded scan of the whole failure-queue topic, every partition."""
    return q.read_queue(spark, table_path(tables_dir, "lead_queue"), topic=FAILURE_TOPIC)


def ingest_leads(queue: DataFrame, out_dir: str):
    """Scan the queue once; write the typed leads table and the quarantine table.

    Returns (leads, quarantine) read back from what was written.
    """
    split = persist(env.split_messages(queue), f"{out_dir}/messages")
    leads = persist(
        split.filter(F.col("reason").isNull()).select(
            "request_id", "lead_data", "partition", "offset", "timestamp"
        ),
        f"{out_dir}/leads",
    )
    quarantine = persist(
        split.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason"),
        f"{out_dir}/quarantine",
    )
    return leads, quarantine


def read_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_queue(spark, tables_dir)


def parse_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.parse_envelopes(scan_queue(spark, tables_dir))


def extract_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.extract_leads(scan_queue(spark, tables_dir))


def distinct_request_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.distinct_request_ids(extract_leads(spark, tables_dir))


def latest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.latest_payloads(extract_leads(spark, tables_dir))


def build_retry_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.build_retry_payloads(latest_payloads(spark, tables_dir))


def duplicate_queue_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.duplicate_messages(extract_leads(spark, tables_dir))


def queue_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.partition_summary(scan_queue(spark, tables_dir))


def quarantine_queue_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table written by an ingest run."""
    _, quarantine = ingest_leads(scan_queue(spark, tables_dir), new_run_dir(spark, "ingest"))
    return quarantine


def ingest_queue_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leads table written by an ingest run (rejected messages set aside)."""
    leads, _ = ingest_leads(scan_queue(spark, tables_dir), new_run_dir(spark, "ingest"))
    return leads


def approx_distinct_queue_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct request ids (1% relative s.d.)."""
    leads = extract_leads(spark, tables_dir)
    return leads.agg(
        F.approx_count_distinct("request_id", rsd=0.005).cast("double").alias("requests_estimate")
    )


def queue_registration_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the tracking table trails the failure queue, per partition.

    For each (topic, partition): the valid messages whose request id the
    tracking table does not know yet, how many distinct such ids, and the
    oldest such message's timestamp and offset. A growing count means the
    retry job is not keeping up with the queue.
    """
    from leadflow.sources.tables import read_table

    leads = env.extract_leads(scan_queue(spark, tables_dir))
    known = read_table(spark, tables_dir, "lead_tracking").select("request_id")
    waiting = leads.join(known, "request_id", "left_anti")
    return waiting.groupBy(F.lit(FAILURE_TOPIC).alias("topic"), "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("request_id").alias("request_ids"),
        F.min("timestamp").alias("oldest_timestamp"),
        F.min("offset").alias("oldest_offset"),
    )
