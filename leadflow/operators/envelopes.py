"""Failure-queue messages: parsing, validation, de-duplication and building.

A queue message value is the UTF-8 JSON envelope
``{"LeadData": <lead>, "RequestId": "<id>"}``. Parsing keeps every non-empty
message; extraction keeps those that carry both an id and a lead object.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions.json_text import STRICT_JSON, json_kind

def _classified(queue: DataFrame) -> DataFrame:
    """Queue rows with the typed envelope fields and the rejection reason.

    reason is NULL for a message that carries both a request id and a lead.
    """
    empty = F.col("value").isNull() | (F.octet_length("value") == 0)
    text = F.col("value").cast("string")
    utf8 = F.is_valid_utf8(text)
    df = queue.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        empty.alias("_empty"),
        F.when(~empty & utf8, text).alias("_text"),
    )
    df = df.withColumn("_kind", F.when(F.col("_text").isNotNull(), json_kind(F.col("_text"))))
    parsed = F.from_json(
        F.when(F.col("_kind") == "object", F.col("_text")), schemas.ENVELOPE, STRICT_JSON
    )
    df = df.withColumn("_env", parsed)
    request_id = F.col("_env.RequestId")
    lead_data = F.col("_env.LeadData")
    reason = (
        F.when(F.col("_empty"), "empty")
        .when(F.coalesce(F.col("_kind"), F.lit("malformed")) != "object", "malformed")
        .when(request_id.isNull(), "missing_request_id")
        .when(lead_data.isNull(), "missing_lead")
    )
    return df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        request_id.alias("request_id"),
        lead_data.alias("lead_data"),
        F.col("_empty").alias("is_empty"),
        reason.alias("reason"),
    )


def parse_envelopes(queue: DataFrame) -> DataFrame:
    """One row per non-empty message with its typed envelope.

    A value that is not valid UTF-8, not strict JSON or not a JSON object keeps
    its row with request_id and lead_data NULL.
    """
    return _classified(queue).filter(~F.col("is_empty")).select(
        "topic", "partition", "offset", "timestamp", "request_id", "lead_data"
    )


def extract_leads(queue: DataFrame) -> DataFrame:
    """Messages that carry both a request id and a lead, one row per message."""
    return (
        _classified(queue)
        .filter(F.col("reason").isNull())
        .select("request_id", "lead_data", "partition", "offset", "timestamp")
    )


def quarantine_messages(queue: DataFrame) -> DataFrame:
    """Messages that cannot be retried, with the first reason that applies."""
    return (
        _classified(queue)
        .filter(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "reason")
    )


def split_messages(queue: DataFrame) -> DataFrame:
    """Every message once, with its lead fields and its rejection reason (or NULL)."""
    return _classified(queue).drop("is_empty")


def distinct_request_ids(leads: DataFrame) -> DataFrame:
    """Each request id with at least one valid lead; ids compare as exact text."""
    return leads.select("request_id").distinct()


def latest_payloads(leads: DataFrame) -> DataFrame:
    """One lead per request id: the message with the greatest (partition, offset).

    A partial aggregate per task keeps the shuffle to one row per id and task,
    however often an id was queued.
    """
    order = F.struct("partition", "offset")
    best = F.max_by(F.struct("lead_data", "partition", "offset"), order)
    return (
        leads.groupBy("request_id")
        .agg(best.alias("_best"))
        .select(
            "request_id",
            F.col("_best.lead_data").alias("lead_data"),
            F.col("_best.partition").alias("partition"),
            F.col("_best.offset").alias("offset"),
        )
    )


def duplicate_messages(leads: DataFrame) -> DataFrame:
    """Request ids queued more than once and how many distinct leads they carry."""
    return (
        leads.groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(F.col("lead_data")).alias("distinct_leads"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .filter(F.col("messages") >= 2)
    )


def partition_summary(queue: DataFrame) -> DataFrame:
    """Per topic partition: message and offset ranges, time range, accepted, rejected."""
    df = _classified(queue)
    accepted = F.count_if(F.col("reason").isNull())
    return (
        df.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            accepted.alias("accepted"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("min_timestamp"),
            F.max("timestamp").alias("max_timestamp"),
        )
        .select(
            "topic",
            "partition",
            "messages",
            "accepted",
            (F.col("messages") - F.col("accepted")).alias("rejected"),
            "min_offset",
            "max_offset",
            "min_timestamp",
            "max_timestamp",
        )
    )


# Namespace for the name-based request ids of envelopes built from
# submissions (a fixed random UUID; ids are UUID version 5 of the seq text).
REQUEST_ID_NAMESPACE = "6f1c2a7e-3b8d-4c55-9e0a-2d4b7f9c1e33"


def uuid5_text(name: Column, namespace: str = REQUEST_ID_NAMESPACE) -> Column:
    """Lower-case UUID version 5 text of a name under a namespace UUID."""
    ns = F.unhex(F.lit(namespace.replace("-", "")))
    digest = F.sha1(F.concat(ns, F.encode(name, "UTF-8")))
    variant = F.lower(
        F.conv(
            (F.conv(F.substr(digest, F.lit(17), F.lit(1)), 16, 10).cast("int") % 4 + 8).cast(
                "string"
            ),
            10,
            16,
        )
    )
    return F.concat_ws(
        "-",
        F.substr(digest, F.lit(1), F.lit(8)),
        F.substr(digest, F.lit(9), F.lit(4)),
        F.concat(F.lit("5"), F.substr(digest, F.lit(14), F.lit(3))),
        F.concat(variant, F.substr(digest, F.lit(18), F.lit(3))),
        F.substr(digest, F.lit(21), F.lit(12)),
    )


def request_id_of(seq: str) -> Column:
    """The request id that ``build_envelopes`` gives to a submission."""
    return uuid5_text(F.col(seq).cast("string"))


def build_envelopes(submissions: DataFrame, request_id: Column = None) -> DataFrame:
    """Wrap each body in the failure-queue envelope with a request id.

    The whole body is kept when it is strict JSON of any type; otherwise
    LeadData is null. The default request id is derived from seq, so a replay
    gives the same ids.
    """
    rid = request_id if request_id is not None else request_id_of("seq")
    kind = json_kind(F.col("body"))
    lead_json = F.when(kind.isin("object", "not_object"), F.col("body")).otherwise(F.lit("null"))
    df = submissions.select("seq", rid.alias("request_id"), lead_json.alias("_lead"))
    # {"RequestId":"..."} from to_json, so the id is escaped as JSON text.
    id_member = F.to_json(F.struct(F.col("request_id").alias("RequestId")))
    value = F.concat(
        F.lit('{"LeadData":'), F.col("_lead"), F.lit(","), F.substr(id_member, F.lit(2))
    )
    return df.select("seq", "request_id", value.alias("value"))
