"""Reports over time: delivery latency, retry progress, and how far tracking lags."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions.time import EPOCH, micros_between, micros_since_epoch, ntz_literal
from leadflow.operators import envelopes as env
from leadflow.operators import intake as itk
from leadflow.plans import failure_queue as fq
from leadflow.plans import intake_jobs as ij
from leadflow.plans.settings import FAILURE_TOPIC
from leadflow.sources.tables import read_table

HOUR_US = 3_600_000_000
#: The hours that queue_lag reports on, both included.
LAG_HOURS = dt.datetime(2025, 3, 3, 1), dt.datetime(2025, 3, 31)


def delivery_latency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of arrival: leads posted, answered, and quantiles of the time taken."""
    leads = ij.authorized(spark, tables_dir).where(F.col("auth_result").isin(itk.ACCEPTED)).select("seq", "received_at")
    first = read_table(spark, tables_dir, "delivery_calls").where("attempt = 1").select("seq", "answered_at").distinct()
    taken = F.floor(micros_between(F.col("received_at"), F.col("answered_at")) / 1000).cast("long")
    timed = leads.join(first, "seq", "left").select(F.to_date("received_at").alias("day"), taken.alias("ms"))
    quantile = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY ms)").cast("long").alias(f"p{round(p * 100)}_ms")
    return timed.groupBy("day").agg(
        F.count("*").alias("calls"), F.count("ms").alias("answered"), quantile(0.5), quantile(0.9), quantile(0.99), F.max("ms").alias("max_ms")
    )


def retry_outcome_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How statuses changed from each snapshot of the tracking table to the next."""
    history = read_table(spark, tables_dir, "tracking_history").select("request_id", "snapshot_at", "retry_count", "last_retry_status")
    # One row for each snapshot, so a single ordered window is small.
    times = history.select("snapshot_at").distinct()
    times = times.withColumn("before", F.lag("snapshot_at").over(Window.orderBy("snapshot_at"))).where("before IS NOT NULL")
    now = history.join(times, "snapshot_at")
    earlier = history.select(
        "request_id",
        F.col("snapshot_at").alias("before"),
        F.col("retry_count").alias("count_before"),
        F.col("last_retry_status").alias("status_before"),
        F.lit(True).alias("known"),
    )
    joined = now.join(earlier, ["request_id", "before"], "left")
    count_before = F.when(F.col("known"), F.col("count_before")).otherwise(0)
    return joined.groupBy(
        "snapshot_at",
        F.when(F.col("known"), F.col("status_before")).otherwise("").alias("from_status"),
        F.col("last_retry_status").alias("to_status"),
    ).agg(F.count("*").alias("requests"), F.count_if(F.col("retry_count") > count_before).alias("retried"))


def _hour(value: dt.datetime) -> int:
    return int((value - EPOCH) / dt.timedelta(hours=1))


def _hour_time(hour: Column) -> Column:
    return ntz_literal(EPOCH) + F.make_dt_interval(F.lit(0), hour.cast("int"))


def queue_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per queue partition and hour: valid messages whose request isn't tracked yet.

    A message waits from the hour after it was sent to the hour of its registration.
    Messages are counted by these two hours first, so the expansion to single hours
    doesn't grow with the queue.
    """
    first, last = map(_hour, LAG_HOURS)
    queue = fq.scan_queue(spark, tables_dir)
    registered = read_table(spark, tables_dir, "lead_tracking").groupBy("request_id").agg(F.min("create_ts").alias("create_ts"))
    since = F.floor(F.unix_micros("timestamp") / HOUR_US) + 1
    until = F.coalesce(F.floor(micros_since_epoch(F.col("create_ts")) / HOUR_US), F.lit(last))
    spans = (
        env.extract_leads(queue)
        .withColumn("topic", F.lit(FAILURE_TOPIC))
        .join(registered, "request_id", "left")
        .groupBy("topic", "partition", F.greatest(since, F.lit(first)).alias("since"), F.least(until, F.lit(last)).alias("until"))
        .agg(F.count("*").alias("n"), F.min("timestamp").alias("oldest"))
        .where("since <= until")
    )
    waiting = (
        spans.withColumn("h", F.explode(F.sequence("since", "until")))
        .groupBy("topic", "partition", "h")
        .agg(F.sum("n").alias("waiting"), F.min("oldest").alias("oldest_timestamp"))
    )
    hours = queue.select("topic", "partition").distinct().withColumn("h", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))))
    return hours.join(waiting, ["topic", "partition", "h"], "left").select(
        "topic", "partition", _hour_time(F.col("h")).alias("hour"), F.coalesce("waiting", F.lit(0)).cast("long").alias("waiting"), "oldest_timestamp"
    )
