"""Members of JSON objects with their types, checked against rules in plain Python."""

import pytest
from pyspark.sql import functions as F

from leadflow.functions import json_text
from leadflow.operators import retry, tokens
from tests import plain_json

# Made up for the test, some of them deliberately broken.
TEXTS = [
    None, "", "{}", "[]", "null", '"s"', "7", "true", ' {"ip" : "a", "timestamp" : "t"} ', '{"ip":"a","IP":"b","timestamp":"t","timestamp":"u"}',
    '{"ip":1.50,"timestamp":1e999}', '{"ip":-0.0,"timestamp":12345678901234567890123456789}', '{"ip":true}', '{"ip":"true"}', '{"ip":null,"timestamp":null}',
    '{"ip":{"ip":"x"}}', '{"ip":["1"]}', '{"x":{"ip":"a","ip":"b"},"ip":"z"}', '{"ip":"\\ud83d","timestamp":"\\ude00\\ud83d\\ude00\\ud83d\\ud83d\\ude00"}',
    '{"ip":"a\\"b","timestamp":"\\\\"}', '{"ip":"\\\\\\"}","timestamp":"\'"}', '{"ip":"\\\\ud83d"}', '{"ip":": 12, 3","timestamp":"-4"}', '{"ip":"$1","timestamp":"\\u0041\\n\\t"}',
    '{"ip":"a","timestamp":"' + "\\\\\\n" * 50_000 + '"}', '{"ip":"a",' + ",".join(f'"k{i}":{i}' for i in range(20_000)) + "}", "{'ip':'a'}", '{"ip":"a"} x', '{"ip":"a"', '{"ip":01}',
    '{"status":"empty","message":"m"}', '{"status":true,"message":null}', '{"message":false}', '{"message":"a","message":"b"}', '{"message":1.50}', '{"message":{"a":[1,"x"]}}', '{"Message":"m"}',
    '{"status":"EMPTY"}', ' "a\\"b\\ud83d"', "OK", "<html>", '{"Id":{"Source":"web","Source":"app"},"Val":1}', '{"Id":{"Source":1}}', '{"Id":"x"}', '{"Id":{"Source":"\\"q\\""}}', '{"Id":null}',
]


def different(spark, texts, column, rule):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", column(F.col("t")).alias("got")).collect()
    got = {r["i"]: tuple(r["got"]) if isinstance(r["got"], tuple) else r["got"] for r in rows}
    return [(str(t)[:80], got[i], rule(t)) for i, t in enumerate(texts) if got[i] != rule(t)]


def token_request_fields(text):
    """The fields of valid requests; those of others don't matter."""
    fields = json_text.token_request_fields(text)
    return F.struct(fields["valid"].alias("valid"), *(F.when(fields["valid"], fields[n]).alias(n) for n in ("ip", "ts")))


COLUMNS = {"token_request_fields": token_request_fields, "lead_source": json_text.lead_source, "response_fields": json_text.response_fields}


@pytest.mark.parametrize("name", list(COLUMNS))
def test_made_up_texts(spark, name):
    assert different(spark, TEXTS, COLUMNS[name], getattr(plain_json, name)) == []


@pytest.mark.parametrize("table, name", [("token_requests", "token_request_fields"), ("retry_responses", "response_fields"), ("submissions", "lead_source")])
def test_recorded_texts(spark, data_root, table, name):
    texts = [r[0] for r in spark.read.parquet(f"{data_root}/sf0.01/{table}.parquet").select("body").distinct().collect()]
    assert different(spark, texts, COLUMNS[name], getattr(plain_json, name)) == []


def test_no_python_in_the_plans(spark):
    requests = spark.createDataFrame([], "seq long, received_at timestamp_ntz, body string")
    responses = spark.createDataFrame([], "request_id string, status_code int, body string, error_kind string, error string")
    for df in (tokens.validate_token_requests(requests), retry.classify_retry_results(responses)):
        assert "Python" not in df._jdf.queryExecution().toString()
