"""Operational reports over the intake, token and delivery logs.

Each report is one or two aggregations over the per-request outcomes; counts
are combined with a single grouped aggregation over tagged rows rather than
several joins, so hot client IPs are reduced map-side before any shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions.json_text import json_kind, lead_source
from leadflow.functions.text import null_or_empty
from leadflow.functions.time import micros_between
from leadflow.operators import intake as itk
from leadflow.plans import intake_jobs as ij
from leadflow.plans import token_jobs as tj
from leadflow.plans.settings import DEFAULT_SUCCESS_CODES, RETRY_PARAM, client_id_key
from leadflow.sources.tables import read_table
from leadflow.sources.workspace import cut_lineage


def _day(col="received_at"):
    """UTC calendar day of a UTC wall-clock timestamp."""
    return F.to_date(F.col(col)).alias("day")


def _tokens(spark, tables_dir) -> DataFrame:
    """The tokens table, computed once for a report that reads it twice."""
    return cut_lineage(tj.tokens_table(spark, tables_dir))


def _routes(spark, tables_dir, keep=(), tokens: DataFrame = None) -> DataFrame:
    """Route of every submission from the recorded answers (no side effects)."""
    recorded = read_table(spark, tables_dir, "delivery_responses")
    deliveries = itk.classify_deliveries(recorded, DEFAULT_SUCCESS_CODES, keep=["queue_error"])
    auth = ij.authorized(spark, tables_dir, keep=keep, tokens=tokens)
    return itk.route_submissions(auth, deliveries, keep=["client_ip", "is_retry", *keep])


def bypass_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions that skipped the token check by carrying the retry flag."""
    routed = _routes(spark, tables_dir, keep=["query", "auth_token", "auth_id"])
    has_headers = ~null_or_empty(F.col("auth_token")) & ~null_or_empty(F.col("auth_id"))
    return routed.filter(F.col("auth_result") == "retry_bypass").select(
        "seq", "received_at", "query", has_headers.alias("has_auth_headers"), "client_ip", "route"
    )


def client_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client IP: token requests, tokens, submissions and their outcomes."""
    validated = tj.validated_requests(spark, tables_dir)
    tokens = _tokens(spark, tables_dir)
    none = F.lit(None).cast("string")
    tagged = (
        validated.filter(F.col("status") == 200)
        .select("ip", F.lit("request").alias("k"), none.alias("auth"), none.alias("route"))
        .unionByName(
            tokens.select("ip", F.lit("token").alias("k"), none.alias("auth"), none.alias("route"))
        )
        .unionByName(
            _routes(spark, tables_dir, tokens=tokens)
            .filter(F.col("client_ip").isNotNull())
            .select(
                F.col("client_ip").alias("ip"),
                F.lit("submission").alias("k"),
                F.col("auth_result").alias("auth"),
                "route",
            )
        )
    )
    k, sub = F.col("k"), F.col("k") == "submission"
    return tagged.groupBy("ip").agg(
        F.count_if(k == "request").alias("token_requests"),
        F.count_if(k == "token").alias("tokens_issued"),
        F.count_if(sub).alias("submissions"),
        F.count_if(sub & (F.col("auth") == "ok")).alias("ok"),
        F.count_if(sub & (F.col("auth") == "bad_token")).alias("bad_token"),
        F.count_if(sub & (F.col("route") == "delivered")).alias("delivered"),
        F.count_if(sub & (F.col("route") == "queued")).alias("queued"),
    )


#: Characters of a token: 32 bytes as Base64.
TOKEN_LENGTH = 44


def top_clients(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n client IPs with the most submissions; ties by IP (binary order)."""
    ips = ij.decode_client_ids(spark, tables_dir).filter(F.col("client_ip").isNotNull())
    counts = ips.groupBy(F.col("client_ip").alias("ip")).agg(F.count(F.lit(1)).alias("submissions"))
    order = [F.col("submissions").desc(), F.col("ip").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def stale_token_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why a presented token was refused: expired, another client's, or unknown."""
    issued = _tokens(spark, tables_dir)
    auth = ij.authorized(spark, tables_dir, keep=["auth_token"], tokens=issued)
    bad = auth.filter(F.col("auth_result") == "bad_token").select(
        "seq", "client_ip", "auth_token", "received_at"
    )
    tokens = issued.select(F.col("token").alias("_token"), F.col("ip").alias("_ip"), "expires_at")
    # One join on the presented token text (a hash of ip and client time, so
    # few issuances share it), then one row per submission. Texts that no token can
    # have, such as the common "none", get keys of their own.
    possible = F.length("auth_token") == TOKEN_LENGTH
    presented = F.when(possible, F.col("auth_token")).otherwise(F.concat(F.lit("no token "), F.col("seq").cast("string")))
    same_ip = F.col("_ip") == F.col("client_ip")
    matches = (
        bad.withColumn("_token", presented).join(tokens, "_token", "left")
        .groupBy("seq", "client_ip", "received_at")
        .agg(
            F.max(F.when(same_ip & (F.col("expires_at") <= F.col("received_at")), F.col("expires_at"))).alias("_expired_at"),
            F.max(F.coalesce(F.col("_ip").isNotNull() & ~same_ip, F.lit(False))).alias("_other"),
        )
    )
    cause = (
        F.when(F.col("_expired_at").isNotNull(), "expired")
        .when(F.col("_other"), "other_ip")
        .otherwise("unknown")
    )
    seconds = F.when(
        F.col("_expired_at").isNotNull(),
        F.floor(micros_between(F.col("_expired_at"), F.col("received_at")) / 1_000_000),
    )
    return matches.select(
        "seq", "client_ip", cause.alias("cause"), seconds.cast("bigint").alias("expired_seconds")
    )


def token_hit_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    answers = tj.answer_token_requests(spark, tables_dir)
    status = F.col("status")
    daily = answers.groupBy(_day()).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status == 200).alias("ok"),
        F.count_if(status == 400).alias("invalid_json"),
        F.count_if(status == 417).alias("missing_fields"),
        F.count_if((status == 200) & ~F.col("cache_hit")).alias("issued"),
        F.count_if(F.col("cache_hit")).alias("hits"),
    )
    return daily.withColumn(
        "hit_rate", F.when(F.col("ok") > 0, F.col("hits") / F.col("ok")).cast("double")
    )


def delivery_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    routes = _routes(spark, tables_dir)
    # Routes hold one row per submission seq, so a count is a distinct count.
    return routes.groupBy(_day(), "route").agg(F.count(F.lit(1)).alias("submissions"))


def downstream_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery calls by (status_code, error_kind) with successes and share."""
    recorded = read_table(spark, tables_dir, "delivery_responses")
    accepted = ij.authorized(spark, tables_dir).filter(F.col("auth_result").isin(itk.ACCEPTED))
    results = itk.classify_deliveries(recorded, DEFAULT_SUCCESS_CODES, keep=["status_code", "error_kind"])
    classified = accepted.select("seq").join(results, "seq")
    groups = classified.groupBy("status_code", "error_kind").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("is_success")).alias("successes")
    )
    total = F.sum("calls").over(Window.partitionBy())
    return groups.withColumn("share", (F.col("calls") / total).cast("double"))


def _ok_with_token(spark, tables_dir, tokens: DataFrame = None) -> DataFrame:
    auth = itk.authorize_submissions(
        ij.submissions(spark, tables_dir, ij.AUTH_COLUMNS),
        tokens if tokens is not None else tj.tokens_table(spark, tables_dir),
        client_id_key(spark),
        RETRY_PARAM,
        with_token=True,
    )
    return auth.filter(F.col("auth_result") == "ok")


def token_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issued token: accepted submissions that presented it, first and last use.

    An IP has at most one live token at a time, so the 'ok' submissions inside
    a token's interval are exactly those that matched it: an equi-join on
    (ip, issued_at) replaces a range join.
    """
    tokens = _tokens(spark, tables_dir)
    uses = (
        _ok_with_token(spark, tables_dir, tokens)
        .groupBy(F.col("client_ip").alias("ip"), F.col("token_issued_at").alias("issued_at"))
        .agg(
            F.count(F.lit(1)).alias("ok_submissions"),
            F.min("received_at").alias("first_use"),
            F.max("received_at").alias("last_use"),
        )
    )
    return tokens.join(uses, ["ip", "issued_at"], "left").select(
        "ip",
        "issued_at",
        "token",
        F.coalesce(F.col("ok_submissions"), F.lit(0)).alias("ok_submissions"),
        "first_use",
        "last_use",
    )


def approx_token_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily p50/p90/p99 of token age (seconds) at an accepted submission."""
    ok = _ok_with_token(spark, tables_dir)
    age = micros_between(F.col("token_issued_at"), F.col("received_at")) / 1e6
    q = F.percentile_approx(age, [0.5, 0.9, 0.99], 10000)
    return (
        ok.groupBy(_day())
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "day",
            "n",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def approx_distinct_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = tj.validated_requests(spark, tables_dir).filter(F.col("status") == 200)
    return valid.groupBy(_day()).agg(
        F.approx_count_distinct("ip", rsd=0.01).cast("double").alias("clients_estimate")
    )


def invalid_lead_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = ij.submissions(spark, tables_dir, ["seq", "received_at", "body"])
    kind = json_kind(F.col("body"))
    return (
        subs.select("seq", "received_at", kind.alias("kind"), F.char_length("body").cast("int").alias("length"))
        .filter(F.col("kind") != "object")
    )


def leads_by_source_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads taken or queued, by day and the source that they name."""
    # The source is read first, so that no body leaves the scan.
    posted = read_table(spark, tables_dir, "submissions")
    sources = posted.select("seq", lead_source(F.col("body")).alias("source")).distinct()
    leads = _routes(spark, tables_dir).filter(F.col("route").isin("delivered", "queued"))
    return leads.join(sources, "seq").groupBy(_day(), "source").agg(F.count(F.lit(1)).alias("leads"))
