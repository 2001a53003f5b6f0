"""Retry payloads and the classification of recorded retry responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.json_text import response_fields
from leadflow.functions.text import truncate_chars

# Longest stored response message, in characters.
MAX_RESPONSE_CHARS = 1000


def build_retry_payloads(payloads: DataFrame) -> DataFrame:
    """Serialise each lead as {Id, Val}; missing fields are written as JSON null."""
    return payloads.select("request_id", payload_text().alias("payload"))


def payload_text() -> Column:
    """The JSON text posted for the column lead_data."""
    return F.to_json(
        F.struct(F.col("lead_data.Id").alias("Id"), F.col("lead_data.Val").alias("Val")),
        {"ignoreNullFields": "false"},
    )


def classify_retry_results(responses: DataFrame, key: str = "request_id") -> DataFrame:
    """Tracking status and stored message for each recorded retry response.

    Repeated responses of an id are identical copies and count once.

    Status: a 200 whose body is a JSON object with status "empty" is Empty,
    any other 200 is Success, every other code Failure. Message: timeouts and
    transport errors get fixed texts; an object with a message member gives
    '<code>: <message>' (a null message prints as None); a JSON string gives
    its unquoted text; anything else the raw body. The message is cut to 1,000
    characters.
    """
    df = responses.distinct()
    transport_error = F.col("error_kind").isNotNull() | F.col("status_code").isNull()
    code = (
        F.when(F.col("error_kind") == "timeout", F.lit(408))
        .when(transport_error, F.lit(500))
        .otherwise(F.col("status_code"))
    )
    facts = response_fields(F.col("body"))
    df = df.select(
        key, "body", "error_kind", "error", transport_error.alias("_transport"),
        code.alias("code"), facts.alias("_f"),
    )
    status = (
        F.when(
            (F.col("code") == 200) & (F.col("_f.kind") == "object") & (F.col("_f.status") == "empty"),
            "Empty",
        )
        .when(F.col("code") == 200, "Success")
        .otherwise("Failure")
    )
    prefix = F.concat(F.col("code").cast("string"), F.lit(": "))
    message = (
        F.when(F.col("error_kind") == "timeout", F.lit("408: Request timeout"))
        .when(
            F.col("_transport"),
            F.concat(F.lit("500: Request failed: "), F.coalesce(F.col("error"), F.lit(""))),
        )
        .when(F.col("_f.has_message"), F.concat(prefix, F.col("_f.message")))
        .when(F.col("_f.kind") == "string", F.concat(prefix, F.col("_f.message")))
        .otherwise(F.concat(prefix, F.coalesce(F.col("body"), F.lit(""))))
    )
    return df.select(
        key,
        F.col("code").cast("int").alias("code"),
        status.alias("last_retry_status"),
        truncate_chars(message, MAX_RESPONSE_CHARS).alias("last_response"),
    )
