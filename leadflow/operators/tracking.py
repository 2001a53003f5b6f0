"""The retry tracking table: selection, insert-only and update-only merges, reports.

The table holds one row per request id (a few ids may sit on two rows when
passes overlapped). A request starts at retry_count 0 with status ''. Every
attempt adds one. It stays eligible while retry_count < 4 and the status is not
exactly 'Success'; NULL counts or statuses are never eligible.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.time import ntz_literal
from leadflow.schemas import TRACKING_COLUMNS

MAX_RETRIES = 4
SUCCESS = "Success"
# Statuses a tracking row may hold.
KNOWN_STATUSES = ["", "Success", "Empty", "Failure"]


def _ts(value) -> F.Column:
    return ntz_literal(value)


def eligible_condition(max_retries: int = MAX_RETRIES) -> F.Column:
    """Due for another attempt; NULL when the count or status is NULL.

    Used bare in filters (where NULL drops the row) so the comparison can be
    pushed down to the Parquet scan.
    """
    return (F.col("retry_count") < max_retries) & (F.col("last_retry_status") != SUCCESS)


def eligibility(max_retries: int = MAX_RETRIES) -> F.Column:
    """Due for another attempt as a boolean; NULL count or status makes it false."""
    return F.coalesce(eligible_condition(max_retries), F.lit(False))


def eligible_retries(tracking: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Rows due for another delivery attempt (the filter reaches the scan)."""
    return tracking.filter(eligible_condition(max_retries)).select(
        "request_id", "retry_count", "last_retry_status", "create_ts"
    )


def new_request_ids(tracking: DataFrame, ids: DataFrame) -> DataFrame:
    """Queued ids that equal no tracked id (exact text)."""
    known = tracking.select("request_id")
    return ids.select("request_id").join(known, "request_id", "left_anti")


def register_requests(tracking: DataFrame, ids: DataFrame, now) -> DataFrame:
    """Insert-only merge: unseen ids get count 0, status and response '', both times now.

    Existing rows, duplicates included, pass through unchanged, so running it
    again on its own output adds nothing.
    """
    now_col = _ts(now)
    fresh = new_request_ids(tracking, ids).select(
        "request_id",
        F.lit(0).cast("int").alias("retry_count"),
        F.lit("").alias("last_retry_status"),
        F.lit("").alias("last_response"),
        now_col.alias("create_ts"),
        now_col.alias("updated_ts"),
    )
    return tracking.select(*TRACKING_COLUMNS).unionByName(fresh)


def apply_retry_results(tracking: DataFrame, results: DataFrame, now) -> DataFrame:
    """Update-only merge of one result per request id.

    A matched row gets retry_count + 1, the new status and response and
    updated_ts = now; create_ts is kept. Unknown ids add nothing, and every row
    of a duplicated id is updated, so the row count never changes.
    """
    # One result per id, so the join can never multiply tracking rows; if a
    # results table holds two for an id, the greatest (status, response) wins.
    one = results.groupBy("request_id").agg(
        F.max(F.struct("last_retry_status", "last_response")).alias("_r")
    )
    res = one.select(
        "request_id",
        F.col("_r.last_retry_status").alias("_status"),
        F.col("_r.last_response").alias("_response"),
        F.lit(True).alias("_hit"),
    )
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return tracking.join(res, "request_id", "left").select(
        "request_id",
        F.when(hit, F.col("retry_count") + 1).otherwise(F.col("retry_count")).alias("retry_count"),
        F.when(hit, F.col("_status")).otherwise(F.col("last_retry_status")).alias("last_retry_status"),
        F.when(hit, F.col("_response")).otherwise(F.col("last_response")).alias("last_response"),
        "create_ts",
        F.when(hit, _ts(now)).otherwise(F.col("updated_ts")).alias("updated_ts"),
    )


def eligible_requests(eligible: DataFrame) -> DataFrame:
    """One row per eligible id: smallest retry_count, earliest create_ts."""
    return eligible.groupBy("request_id").agg(
        F.min("retry_count").alias("retry_count"), F.min("create_ts").alias("create_ts")
    )


def attach_payloads(eligible: DataFrame, payloads: DataFrame) -> DataFrame:
    """Pair each eligible id with its latest lead: an equi-join on the executors."""
    return eligible_requests(eligible).join(
        payloads.select("request_id", "lead_data"), "request_id", "inner"
    )


def orphaned_requests(eligible: DataFrame, payloads: DataFrame) -> DataFrame:
    """Eligible ids whose lead is gone from the queue; they use no attempt."""
    return eligible_requests(eligible).join(
        payloads.select("request_id"), "request_id", "left_anti"
    )


def retry_backlog(tracking: DataFrame, payloads: DataFrame, now, max_retries: int = MAX_RETRIES) -> DataFrame:
    """All ids due for an attempt, with their latest lead and ``has_lead``.

    One outer join of tracked and queued ids does the work of ``register_requests``,
    ``eligible_retries``, ``attach_payloads`` and ``orphaned_requests``: an id that is only
    queued is new, and one that is only tracked has lost its lead.
    """
    due = eligibility(max_retries)
    tracked = tracking.groupBy("request_id").agg(
        F.count_if(due).alias("_due"),
        F.min(F.when(due, F.col("retry_count"))).alias("_count"),
        F.min(F.when(due, F.col("create_ts"))).alias("_created"),
    )
    queued = payloads.select("request_id", "lead_data", F.lit(True).alias("_queued"))
    new = F.col("_due").isNull()
    return (
        tracked.join(queued, "request_id", "full")
        .filter(new | (F.col("_due") > 0))
        .select(
            "request_id",
            F.when(new, 0).otherwise(F.col("_count")).alias("retry_count"),
            F.when(new, _ts(now)).otherwise(F.col("_created")).alias("create_ts"),
            "lead_data",
            F.coalesce("_queued", F.lit(False)).alias("has_lead"),
        )
    )


def exhausted_requests(tracking: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Rows that used all attempts without success and will never be retried."""
    cond = (
        (F.col("retry_count") >= max_retries)
        & F.col("last_retry_status").isNotNull()
        & (F.col("last_retry_status") != SUCCESS)
    )
    return tracking.filter(cond).select(
        "request_id", "retry_count", "last_retry_status", "last_response", "updated_ts"
    )


def validate_tracking(tracking: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """One row per (tracking row, broken rule)."""
    count = F.col("retry_count")
    status = F.col("last_retry_status")
    # Copies per id from a partial aggregation joined back: a request id on
    # very many rows is reduced map-side instead of landing in one window task.
    copies = tracking.groupBy("request_id").agg(F.count(F.lit(1)).alias("_copies"))
    rules = [
        ("duplicate_id", F.col("_copies") > 1),
        ("null_count", count.isNull()),
        ("null_status", status.isNull()),
        ("count_out_of_range", count.isNotNull() & ~count.between(0, max_retries)),
        ("unknown_status", status.isNotNull() & ~status.isin(KNOWN_STATUSES)),
        (
            "status_count_mismatch",
            ((count == 0) & (status != "")) | ((count > 0) & (status == "")),
        ),
        ("time_order", F.col("updated_ts") < F.col("create_ts")),
    ]
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )
    return tracking.join(copies, "request_id", "left").select(
        "request_id", "create_ts", F.explode(broken).alias("rule")
    )


def status_summary(tracking: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Rows per (retry_count, status) group and whether the group is eligible."""
    return (
        tracking.groupBy("retry_count", "last_retry_status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("eligible", eligibility(max_retries))
    )


def recent_requests(tracking: DataFrame, n: int = 10) -> DataFrame:
    """The n most recently registered rows with their 1-based position.

    The top n is taken per task before anything moves (TakeOrderedAndProject);
    only n rows are numbered.
    """
    # Remaining columns break full ties, so the numbering is deterministic.
    order = [
        F.col("create_ts").desc(),
        F.col("request_id").asc(),
        F.col("updated_ts").desc(),
        F.col("retry_count").asc_nulls_first(),
        F.col("last_retry_status").asc_nulls_first(),
        F.col("last_response").asc_nulls_first(),
    ]
    top = tracking.select(*TRACKING_COLUMNS).orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
