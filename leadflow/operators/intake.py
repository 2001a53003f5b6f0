"""The intake service's rules, applied to tables of submissions.

For each submission the service decides, in order: is it a resubmission by
the retry job (then the token check is skipped); are both auth headers
present; does the client id decrypt; is the presented token the live token of
that client IP at arrival. Accepted leads are converted to XML and delivered
downstream; the outcome decides the route and the client's answer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.client_id import client_id_failure, decrypt_client_id
from leadflow.functions.json_text import lead_xml_udf
from leadflow.functions.text import null_or_empty, query_param_value

RETRY_PARAM = "retryJob"

# Client-facing statuses and messages of the intake service.
MISSING_HEADERS = (417, "Expected header values are missing")
ACCESS_DENIED = (401, "Access Denied")
LEAD_RECEIVED = (200, "Lead received")
QUEUE_WRITE_FAILED = (500, "Unknown error from API while writing the failure to the queue with message ")
RETRY_FAILED_STATUS = 525

# Failure details for transport errors on the downstream call.
TIMEOUT_DETAIL = "Status code: 500, Response: Timeout Exception on calling API"
CONNECTION_DETAIL = "Status code: 500, Response: HttpRequest Exception on calling API"

ACCEPTED = ["ok", "retry_bypass"]
REJECTED = ["missing_header", "bad_client_id", "bad_token"]


def is_retry(param: str = RETRY_PARAM):
    """True when the retry query parameter is 'true' in any letter case."""
    return F.lower(query_param_value(F.col("query"), param)) == F.lit("true")


def tag_retry_submissions(submissions: DataFrame, param: str = RETRY_PARAM) -> DataFrame:
    return submissions.select("seq", is_retry(param).alias("is_retry"))


def decode_client_ids(submissions: DataFrame, key) -> DataFrame:
    return submissions.select("seq", decrypt_client_id(F.col("auth_id"), key).alias("client_ip"))


def client_id_failures(submissions: DataFrame, key) -> DataFrame:
    """Present client-id headers that fail to decrypt, with the failing step."""
    reason = client_id_failure(F.col("auth_id"), key)
    return submissions.select("seq", "received_at", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def presented_tokens(submissions: DataFrame, key, param: str = RETRY_PARAM, keep=()) -> DataFrame:
    """What each submission shows of itself: is_retry, client_ip and the token.

    ``_key`` is the client IP of rows whose token is to be checked. Others get a key
    of their own that no IP equals: with a null key, all of them would meet in one task.
    Once decrypted, ``auth_id`` only tells whether there was one, unless ``keep`` names it.
    """
    base = ["seq", "received_at", "auth_token", "auth_id"]
    given = F.when(~null_or_empty(F.col("auth_id")), F.lit("given")).alias("auth_id")
    s = submissions.select(
        *base[:-1],
        "auth_id" if "auth_id" in keep else given,
        is_retry(param).alias("is_retry"),
        decrypt_client_id(F.col("auth_id"), key).alias("client_ip"),
        *[c for c in keep if c not in base],
    )
    checked = ~F.col("is_retry") & F.col("client_ip").isNotNull() & ~null_or_empty(F.col("auth_token"))
    return s.withColumn(
        "_key", F.when(checked, F.col("client_ip")).otherwise(F.concat(F.lit("no check "), F.col("seq").cast("string")))
    )


def issued_tokens(tokens: DataFrame, keep=()) -> DataFrame:
    """The tokens table in the form that ``is_live_token`` compares."""
    return tokens.select(
        F.col("ip").alias("_ip"),
        F.col("token").alias("_token"),
        F.col("issued_at").alias("_issued"),
        F.col("expires_at").alias("_expires"),
        F.lit(True).alias("_live"),
        *keep,
    )


def is_live_token():
    """Whether a submission presents this token of its IP, during its life."""
    return (
        (F.col("_key") == F.col("_ip"))
        & (F.coalesce("auth_token", F.lit("")) == F.col("_token"))
        & (F.col("_issued") <= F.col("received_at"))
        & (F.col("received_at") < F.col("_expires"))
    )


def authorization(joined: DataFrame, keep=(), with_token: bool = False) -> DataFrame:
    """auth_result, status and message of submissions left-joined to their live tokens."""
    token_ok = F.coalesce(F.col("_live"), F.lit(False))
    result = (
        F.when(F.col("is_retry"), "retry_bypass")
        .when(null_or_empty(F.col("auth_token")) | null_or_empty(F.col("auth_id")), "missing_header")
        .when(F.col("client_ip").isNull(), "bad_client_id")
        .when(~token_ok, "bad_token")
        .otherwise("ok")
    )
    status = (
        F.when(result == "missing_header", F.lit(MISSING_HEADERS[0]))
        .when(result.isin("bad_client_id", "bad_token"), F.lit(ACCESS_DENIED[0]))
    )
    message = (
        F.when(result == "missing_header", F.lit(MISSING_HEADERS[1]))
        .when(result.isin("bad_client_id", "bad_token"), F.lit(ACCESS_DENIED[1]))
    )
    return joined.select(
        "seq",
        "received_at",
        "is_retry",
        "client_ip",
        result.alias("auth_result"),
        status.cast("int").alias("status"),
        message.alias("message"),
        *keep,
        *([F.when(result == "ok", F.col("_issued")).alias("token_issued_at")] if with_token else []),
    )


def authorize_submissions(
    submissions: DataFrame,
    tokens: DataFrame,
    key,
    param: str = RETRY_PARAM,
    keep=(),
    with_token: bool = False,
) -> DataFrame:
    """auth_result, status and message per submission; the first rule that holds wins.

    The token check is an equi-join on (client IP, presented token) with the
    arrival inside the token's validity interval. An IP's intervals never
    overlap, so a submission matches at most one token and no row multiplies;
    hot IPs spread over their many tokens instead of one join key.

    ``keep`` names submission columns to carry along; ``with_token`` adds
    token_issued_at, the issuance of the token an 'ok' row presented.
    """
    joined = presented_tokens(submissions, key, param, keep).join(issued_tokens(tokens), is_live_token(), "left")
    return authorization(joined, keep, with_token)


def render_lead_xml(submissions: DataFrame) -> DataFrame:
    """The XML document posted downstream for each lead body."""
    return submissions.select("seq", lead_xml_udf(F.col("body")).alias("xml"))


def classify_deliveries(responses: DataFrame, success_codes, keep=()) -> DataFrame:
    """is_success and the failure detail of each downstream call.

    ``keep`` names columns of ``responses`` to carry along.
    """
    codes = [int(c) for c in success_codes]
    if not codes:
        raise ValueError("success_codes must name at least one status code")
    kind = F.col("error_kind")
    success = kind.isNull() & F.col("status_code").isin(codes)
    success = F.coalesce(success, F.lit(False))
    detail = (
        F.when(success, F.lit(""))
        .when(kind == "timeout", F.lit(TIMEOUT_DETAIL))
        .when(kind == "connection", F.lit(CONNECTION_DETAIL))
        .when(kind.isNotNull(), F.coalesce(F.col("error"), F.lit("")))
        .otherwise(
            F.concat(
                F.lit("Status code: "),
                F.coalesce(F.col("status_code").cast("string"), F.lit("")),
                F.lit(", Response: "),
                F.coalesce(F.col("body"), F.lit("")),
            )
        )
    )
    return responses.select("seq", success.alias("is_success"), detail.alias("detail"), *keep)


def route_submissions(auth: DataFrame, deliveries: DataFrame, keep=()) -> DataFrame:
    """One route, status and message per submission.

    ``auth`` comes from authorize_submissions; ``deliveries`` has seq,
    is_success, detail and (optionally) queue_error for the accepted leads.
    ``keep`` names columns of ``auth`` to carry along.
    """
    if "queue_error" not in deliveries.columns:
        deliveries = deliveries.withColumn("queue_error", F.lit(None).cast("string"))
    d = deliveries.select("seq", "is_success", "detail", "queue_error")
    df = auth.join(d, "seq", "left")
    rejected = F.col("auth_result").isin(REJECTED)
    delivered = F.coalesce(F.col("is_success"), F.lit(False))
    first = ~F.coalesce(F.col("is_retry"), F.lit(False))
    qerr = F.col("queue_error")
    route = (
        F.when(rejected, "rejected")
        .when(delivered, "delivered")
        .when(first & qerr.isNull(), "queued")
        .when(first, "queue_failed")
        .otherwise("retry_failed")
    )
    status = (
        F.when(rejected, F.col("status"))
        .when(route.isin("delivered", "queued"), F.lit(LEAD_RECEIVED[0]))
        .when(route == "queue_failed", F.lit(QUEUE_WRITE_FAILED[0]))
        .otherwise(F.lit(RETRY_FAILED_STATUS))
    )
    message = (
        F.when(rejected, F.col("message"))
        .when(route.isin("delivered", "queued"), F.lit(LEAD_RECEIVED[1]))
        .when(route == "queue_failed", F.concat(F.lit(QUEUE_WRITE_FAILED[1]), qerr))
        .otherwise(F.col("detail"))
    )
    return df.select(
        "seq",
        "received_at",
        "auth_result",
        route.alias("route"),
        status.cast("int").alias("status"),
        message.alias("message"),
        F.when(~rejected, F.col("detail")).alias("detail"),
        *keep,
    )
