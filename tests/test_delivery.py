"""Executor-side HTTP transports, driven by an injected post function (no sockets)."""

import base64
import socket
import time
import urllib.error

from pyspark.sql import functions as F

from leadflow.operators import delivery as dl


def fake_post(url, data, headers, timeout):
    """A stand-in endpoint: echoes what it was sent, or fails by row."""
    text = data.decode("utf-8")
    if "slow" in text:
        raise socket.timeout("timed out")
    if "down" in text:
        raise urllib.error.URLError(ConnectionRefusedError("refused"))
    if "odd" in text:
        raise ValueError("unexpected")
    echo = f"{url}|{headers.get('Authorization')}|{headers.get('Idempotency-Key')}|{headers['Content-Type']}|{timeout}"
    return 200, echo


# Endpoints (.invalid hosts), user name and password below are made up for
# the test; no request leaves the process.


def test_delivery_transport_calls_once_per_row(spark, scratch):
    leads = spark.createDataFrame(
        [(1, "<root/>"), (2, "<slow/>"), (3, "<down/>"), (4, "<odd/>")], "seq bigint, xml string"
    )
    transport = dl.delivery_transport("http://api.invalid/leads", user="u", password="p", timeout_s=1, post=fake_post)
    answers = {r["seq"]: r for r in dl.deliver_leads(leads, transport, f"{scratch}/answers").collect()}
    assert len(answers) == 4
    auth = "Basic " + base64.b64encode(b"u:p").decode()
    url, got_auth, key, ctype, timeout = answers[1]["body"].split("|")
    assert (answers[1]["status_code"], url, got_auth, key) == (200, "http://api.invalid/leads", auth, "1")
    assert ctype.startswith("application/xml") and float(timeout) == dl.MIN_DELIVERY_TIMEOUT_S
    assert (answers[2]["error_kind"], answers[2]["status_code"]) == ("timeout", None)
    assert answers[3]["error_kind"] == "connection"
    assert (answers[4]["error_kind"], answers[4]["error"]) == ("other", "unexpected")


def test_a_task_makes_few_calls(spark):
    leads = spark.range(1000).select(F.col("id").alias("seq"), F.lit("<root/>").alias("xml"))
    transport = dl.delivery_transport("http://api.invalid/leads", user="u", password="p", calls_per_task=50, post=fake_post)
    calls = transport.send(leads, "seq", "xml").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in calls) == 1000 and max(r["count"] for r in calls) <= 60


def test_calls_of_a_task_wait_together(spark, scratch):
    log = f"{scratch}/calls"

    def slow_post(url, data, headers, timeout):
        time.sleep(0.2)
        with open(log, "a") as out:
            out.write(headers["Idempotency-Key"] + "\n")
        return 200, data.decode()

    leads = spark.range(200).select(F.col("id").alias("seq"), F.col("id").cast("string").alias("xml"))
    transport = dl.delivery_transport("http://api.invalid/leads", user="u", password="p", post=slow_post)
    began = time.monotonic()
    answers = dl.deliver_leads(leads, transport, f"{scratch}/answers")
    assert time.monotonic() - began < 0.5 * 200 * 0.2
    assert {(r["seq"], r["body"]) for r in answers.collect()} == {(i, str(i)) for i in range(200)}
    assert sorted(map(int, open(log).read().split())) == list(range(200))


def test_resubmit_transport_marks_retries(spark, scratch):
    payloads = spark.createDataFrame([("r-1", '{"Id":null,"Val":"v"}')], "request_id string, payload string")
    transport = dl.resubmit_transport("http://intake.invalid/submit", post=fake_post)
    row = dl.resubmit_leads(payloads, transport, f"{scratch}/answers").first()
    url, _, key, ctype, timeout = row["body"].split("|")
    assert url == "http://intake.invalid/submit?retryJob=true"
    assert key == "r-1" and ctype == "application/json" and float(timeout) == 30


def test_recorded_transport_answers_by_key(spark):
    recorded = spark.createDataFrame(
        [(1, 100, "", None, None), (1, 100, "", None, None), (2, None, None, "timeout", "t")],
        "seq bigint, status_code int, body string, error_kind string, error string",
    )
    calls = spark.createDataFrame([(1, "<a/>"), (2, "<b/>"), (3, "<c/>")], "seq bigint, xml string")
    got = {r["seq"]: r for r in dl.RecordedTransport(recorded, "seq").send(calls, "seq", "xml").collect()}
    assert set(got) == {1, 2} and got[2]["error_kind"] == "timeout"
