"""The token service over the recorded token requests."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.time import ntz_literal
from leadflow.operators import tokens as tok
from leadflow.plans.settings import TOKEN_TTL_HOURS
from leadflow.sources.tables import read_table
from leadflow.sources.workspace import new_run_dir, persist

# Moment at which the live-token listing is taken, and the boundary between
# two runs of incremental issuance, for the recorded March 2025 logs.
ACTIVE_AS_OF = dt.datetime(2025, 3, 17, 12, 0, 0)
INCREMENTAL_CUTOFF = dt.datetime(2025, 3, 17, 0, 0, 0)


def validated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tok.validate_token_requests(read_table(spark, tables_dir, "token_requests"))


def token_chain(spark: SparkSession, tables_dir: str, ttl_hours=TOKEN_TTL_HOURS) -> DataFrame:
    return tok.token_chain(tok.valid_requests(validated_requests(spark, tables_dir)), ttl_hours)


def tokens_table(spark: SparkSession, tables_dir: str, ttl_hours=TOKEN_TTL_HOURS) -> DataFrame:
    """Tokens issued over the whole request log (lazy)."""
    return tok.issue_tokens(tok.valid_requests(validated_requests(spark, tables_dir)), ttl_hours)


def validate_token_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validated_requests(spark, tables_dir)


def issue_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue tokens and write the tokens table; returns the written table."""
    return persist(tokens_table(spark, tables_dir), f"{new_run_dir(spark, 'tokens')}/tokens")


def answer_token_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    validated = validated_requests(spark, tables_dir)
    chain = tok.token_chain(tok.valid_requests(validated), TOKEN_TTL_HOURS)
    return tok.answer_token_requests(validated, chain)


def active_tokens(spark: SparkSession, tables_dir: str, as_of=ACTIVE_AS_OF) -> DataFrame:
    return tok.active_tokens(tokens_table(spark, tables_dir), as_of)


def issue_tokens_incremental(
    spark: SparkSession, tables_dir: str, cutoff=INCREMENTAL_CUTOFF
) -> DataFrame:
    """Two runs split at cutoff; the second is seeded from the stored tokens.

    Returns the issuances of the second run.
    """
    run = new_run_dir(spark, "tokens-incremental")
    valid = tok.valid_requests(validated_requests(spark, tables_dir))
    at = ntz_literal(cutoff)
    first = persist(
        tok.issue_tokens(valid.filter(F.col("received_at") < at)),
        f"{run}/run-1/tokens",
    )
    second = tok.issue_tokens(valid.filter(F.col("received_at") >= at), prior=first)
    return persist(second, f"{run}/run-2/tokens")
