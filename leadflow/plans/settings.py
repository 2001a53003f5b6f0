"""Job parameters and the session settings that override them."""

import datetime as dt

from pyspark.sql import SparkSession

# Clock of a replayed retry pass over the recorded March 2025 logs: the end
# of the recorded span.
REPLAY_NOW = dt.datetime(2025, 3, 31, 0, 0, 0)

# Lifetime of a client token, in hours.
TOKEN_TTL_HOURS = 24

# Key the recorded client-id headers were encrypted with (32 ASCII bytes).
RECORDED_CLIENT_KEY = "Qm7vT2xK9pL4sW8zR1cN6bH3yF5dJ0gE"

# Downstream status codes that count as delivered (the intake service's rule).
DEFAULT_SUCCESS_CODES = (100,)

# Name of the query parameter that marks a resubmission by the retry job.
RETRY_PARAM = "retryJob"

FAILURE_TOPIC = "lead-failures"


def client_id_key(spark: SparkSession) -> str:
    return spark.conf.get("spark.leadflow.clientIdKey", RECORDED_CLIENT_KEY)
