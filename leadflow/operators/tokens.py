"""Client tokens: request validation, the per-IP issuance chain, answers.

A valid request issues a token when its IP has none yet or when it arrives at
or after the expiry of the IP's latest token; otherwise it is a cache hit and
gets the live token unchanged. Each issuance depends on the previous
issuance, not on the previous request, so this is neither a session window nor
a lag. ``token_jumps`` finds the issuances, in parallel also within a busy IP.

The token is the padded Base64 text of SHA-256 over '<ip>-<client timestamp>'.
It is an unkeyed hash of two client-supplied values, so it identifies a
session but is not a secret.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.json_text import token_request_fields
from leadflow.functions.text import null_or_empty, trim_unicode
from leadflow.functions.time import ntz_literal
from leadflow.operators import token_jumps as jumps
from leadflow.sources.workspace import cut_lineage

TOKEN_TTL_HOURS = 24


def validate_token_requests(token_requests: DataFrame) -> DataFrame:
    """Status 400 (not a JSON object, or a bad member type), 417 (empty ip or
    timestamp) or 200 for each distinct request seq; the IP is trimmed.

    Repeated rows of a seq are identical copies, so a distinct removes them.
    """
    return validate_rows(token_requests.distinct())


def validate_rows(df: DataFrame, keep=()) -> DataFrame:
    """Row-wise validation without de-duplication (usable on streams)."""
    fields = token_request_fields(F.col("body"))
    df = df.select("seq", "received_at", fields.alias("_f"), *keep)
    valid = F.coalesce(F.col("_f.valid"), F.lit(False))
    ip = F.when(valid, trim_unicode(F.col("_f.ip")))
    ts = F.when(valid, F.col("_f.ts"))
    status = (
        F.when(~valid, F.lit(400))
        .when(null_or_empty(ip) | null_or_empty(ts), F.lit(417))
        .otherwise(F.lit(200))
    )
    message = (
        F.when(status == 400, F.lit("Invalid JSON"))
        .when(status == 417, F.lit("IP and timestamp required"))
    )
    return df.select(
        "seq",
        "received_at",
        ip.alias("ip"),
        ts.alias("client_timestamp"),
        status.cast("int").alias("status"),
        message.alias("message"),
        *keep,
    )


def token_text(ip, client_timestamp):
    """base64(sha256('<ip>-<client timestamp>')) as a column expression."""
    return F.base64(F.unhex(F.sha2(F.concat(ip, F.lit("-"), client_timestamp), 256)))


def latest_prior_tokens(prior: DataFrame) -> DataFrame:
    """The latest stored token per IP: the only one that can still be live."""
    best = F.max_by(F.struct("token", "issued_at", "expires_at", "seq"), F.col("issued_at"))
    return prior.groupBy("ip").agg(best.alias("_t")).select("ip", "_t.*")


def _issuances(valid: DataFrame, ttl_hours: float, prior: DataFrame = None) -> tuple[DataFrame, DataFrame]:
    """The requests, saved, and all tokens they can get: those they issue and the ``seeded`` ones of ``prior``."""
    valid = cut_lineage(valid.select("seq", "ip", "received_at", "client_timestamp"))
    ttl = dt.timedelta(hours=ttl_hours)
    reqs = valid.select("ip", F.col("received_at").alias("t"), "seq", "client_timestamp")
    if prior is not None:
        seeds = latest_prior_tokens(prior)
    else:
        seeds = valid.sparkSession.createDataFrame(
            [], "ip string, token string, issued_at timestamp_ntz, expires_at timestamp_ntz, seq bigint"
        )
    issuing = jumps.issuing_requests(reqs.select("ip", "t", "seq"), seeds.select("ip", "expires_at"), ttl)
    life = F.expr(f"INTERVAL {int(ttl.total_seconds())} SECONDS")
    return reqs, reqs.join(issuing, "seq").select(
        "ip",
        F.col("t").alias("issued_at"),
        (F.col("t") + life).alias("expires_at"),
        F.col("seq").alias("issuer_seq"),
        token_text(F.col("ip"), F.col("client_timestamp")).alias("token"),
        F.lit(False).alias("seeded"),
    ).unionByName(
        seeds.select(
            "ip", "issued_at", "expires_at", F.col("seq").alias("issuer_seq"), "token",
            F.lit(True).alias("seeded"),
        )
    )


def token_chain(valid: DataFrame, ttl_hours: float = TOKEN_TTL_HOURS, prior: DataFrame = None) -> DataFrame:
    """Decide every valid request in (received_at, seq) order per IP.

    ``valid`` has seq, ip, received_at and client_timestamp. ``prior`` is a
    tokens table from an earlier run; its latest token per IP seeds the state,
    so a token live across a run boundary is honoured until its own expiry,
    whatever the lifetime is now.

    Returns one row per request: the token it receives (issued by it or an
    earlier request), its issuance and expiry, and whether it issued.
    """
    reqs, issuances = _issuances(valid, ttl_hours, prior)
    assigned = jumps.assign_tokens(reqs.select("ip", "t", "seq"), issuances, dt.timedelta(hours=ttl_hours), carry=["seeded"])
    return reqs.join(assigned, "seq").select(
        "seq",
        "ip",
        F.col("t").alias("received_at"),
        "issued_at",
        "expires_at",
        "issuer_seq",
        (~F.col("seeded") & (F.col("issuer_seq") == F.col("seq"))).alias("issues"),
        "token",
    )


def issue_tokens(valid: DataFrame, ttl_hours: float = TOKEN_TTL_HOURS, prior: DataFrame = None) -> DataFrame:
    """The tokens table: one row per issuance of the requests that ``token_chain`` would decide."""
    _, issuances = _issuances(valid, ttl_hours, prior)
    return issuances.where(~F.col("seeded")).select("ip", "token", "issued_at", "expires_at", F.col("issuer_seq").alias("seq"))


def answer_token_requests(validated: DataFrame, chain: DataFrame) -> DataFrame:
    """Every request's answer: status and message; token and cache_hit for 200s."""
    answers = chain.select("seq", "token", (~F.col("issues")).alias("cache_hit"))
    return validated.join(answers, "seq", "left").select(
        "seq", "received_at", "ip", "status", "message", "token", "cache_hit"
    )


def active_tokens(tokens: DataFrame, as_of) -> DataFrame:
    """Tokens live at as_of with their cache key 'fbsl-<ip>-token'."""
    at = ntz_literal(as_of)
    live = (F.col("issued_at") <= at) & (at < F.col("expires_at"))
    return tokens.filter(live).select(
        F.concat(F.lit("fbsl-"), F.col("ip"), F.lit("-token")).alias("cache_key"),
        "ip",
        "token",
        "issued_at",
        "expires_at",
    )


def valid_requests(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status") == 200).select(
        "seq", "ip", "received_at", "client_timestamp"
    )
