"""Intake rules: retry flag, client-id decryption, authorisation, XML, routing."""

import base64
import datetime as dt
import json
from urllib.parse import unquote_plus

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from leadflow.functions.json_text import INVALID_LEAD_XML, lead_xml
from leadflow.operators import intake as itk

# A made-up 32-byte key for these tests.
TEST_KEY = "0123456789abcdef0123456789abcdef"
T = dt.datetime(2025, 3, 10, 12)


def test_retry_flag_cases(spark):
    queries = {
        "retryJob=true": True, "retryjob=TRUE": True, "retryJob=%74rue": True, "RETRYJOB=True&x=1": True,
        "a=1&retryJob=true": True, "retryJob=true&retryJob=true": False, "retryJob=": False,
        "retryJob+=true": False, "": False, "retryJob": False, "x=retryJob=true": False,
        "retry%4Aob=true": True, "retryJob=tr%zzue": False, "retryJob=true=1": False,
    }
    df = spark.createDataFrame([(i, q) for i, q in enumerate(queries)], "seq bigint, query string")
    got = {r["seq"]: r["is_retry"] for r in itk.tag_retry_submissions(df).collect()}
    assert [got[i] for i in range(len(queries))] == list(queries.values())


def python_is_retry(query, param="retryJob"):
    values = []
    for pair in query.split("&"):
        if "=" not in pair:
            continue
        name, value = pair.split("=", 1)
        if unquote_plus(name).lower() == param.lower():
            values.append(unquote_plus(value))
    return ",".join(values).lower() == "true"


def test_retry_flag_matches_brute_force(spark, tables):
    from leadflow.plans import intake_jobs

    subs = {r["seq"]: r["query"] for r in pq.read_table(f"{tables}/submissions.parquet").to_pylist()}
    got = {r["seq"]: r["is_retry"] for r in intake_jobs.tag_retry_submissions(spark, tables).collect()}
    assert got == {k: python_is_retry(q) for k, q in subs.items()}


def _header(spark, plain, iv=bytes(range(16)), key=TEST_KEY):
    row = spark.range(1).select(
        F.aes_encrypt(F.lit(plain).cast("binary"), F.lit(key), F.lit("CBC"), F.lit("PKCS"), F.lit(iv)).alias("c")
    ).first()
    blob = bytes(row["c"])
    return base64.b64encode(blob[:16]).decode() + ":" + base64.b64encode(blob[16:]).decode()


def test_client_id_decode_and_failures(spark):
    good = _header(spark, "192.168.1.1")
    assert good == "AAECAwQFBgcICQoLDA0ODw==:jdAsKShKef2k8GEqF2CuAw=="
    iv_b64, ct_b64 = good.split(":")
    cases = {
        good: ("192.168.1.1", None),
        _header(spark, " \t10.0.0.1 "): ("10.0.0.1", None),
        "": (None, None),
        "nocolon": (None, "parts"),
        f"{iv_b64}:{ct_b64}:x": (None, "parts"),
        f"@@@:{ct_b64}": (None, "base64"),
        f"{iv_b64}:{ct_b64[:-2]}": (None, "base64"),
        f"{base64.b64encode(bytes(12)).decode()}:{ct_b64}": (None, "iv_length"),
        f"{iv_b64}:": (None, "ciphertext_length"),
        f"{iv_b64}:{base64.b64encode(base64.b64decode(ct_b64)[:8]).decode()}": (None, "ciphertext_length"),
        _header(spark, "192.168.1.1", key="ffffffffffffffffffffffffffffffff"): (None, "padding"),
        _header(spark, ""): (None, "empty"),
    }
    rows = [(i, T, h) for i, h in enumerate(cases)] + [(len(cases), T, None)]
    df = spark.createDataFrame(rows, "seq bigint, received_at timestamp_ntz, auth_id string")
    ips = {r["seq"]: r["client_ip"] for r in itk.decode_client_ids(df, TEST_KEY).collect()}
    reasons = {r["seq"]: r["reason"] for r in itk.client_id_failures(df, TEST_KEY).collect()}
    for i, (ip, reason) in enumerate(cases.values()):
        if list(cases)[i] == _header(spark, "192.168.1.1", key="ffffffffffffffffffffffffffffffff"):
            # A wrong key fails the padding check almost always; either way no IP equals the plaintext.
            assert ips[i] != "192.168.1.1"
            continue
        assert ips[i] == ip, (i, list(cases)[i])
        assert reasons.get(i) == reason, (i, list(cases)[i])
    assert ips[len(cases)] is None and len(cases) not in reasons


# Lead bodies made up for the test, including malformed ones.
XML_CASES = {
    '{"Id":{"Sequence":"7","Source":"fair","Name":"Ada"},"Val":"call after five"}':
        "<root><Id><Sequence>7</Sequence><Source>fair</Source><Name>Ada</Name></Id><Val>call after five</Val></root>",
    '{"Id":null,"Val":"a<b&c>"}': "<root><Id /><Val>a&lt;b&amp;c&gt;</Val></root>",
    '{"z":[1,2],"a":true}': "<root><z>1</z><z>2</z><a>true</a></root>",
    '{"n":{"@k":"v","#text":"t"}}': '<root><n k="v">t</n></root>',
    '{"e":{},"f":1.50,"g":"tab\\tnew\\nline"}': "<root><e /><f>1.50</f><g>tab\tnew\nline</g></root>",
    "{bad": INVALID_LEAD_XML,
    "null": INVALID_LEAD_XML,
    "[1]": INVALID_LEAD_XML,
    '{"a":1} trailing': INVALID_LEAD_XML,
    "": INVALID_LEAD_XML,
}


def test_xml_rendering(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(XML_CASES)], "seq bigint, body string")
    got = {r["seq"]: r["xml"] for r in itk.render_lead_xml(df).collect()}
    assert [got[i] for i in range(len(XML_CASES))] == list(XML_CASES.values())
    assert lead_xml(None) == INVALID_LEAD_XML


def test_classify_deliveries(spark):
    rows = [(1, 100, "", None, None), (2, 200, "ok", None, None), (3, 503, None, None, None),
            (4, None, None, "timeout", "t"), (5, None, None, "connection", "c"), (6, None, None, "other", "boom")]
    df = spark.createDataFrame(rows, "seq bigint, status_code int, body string, error_kind string, error string")
    got = {r["seq"]: (r["is_success"], r["detail"]) for r in itk.classify_deliveries(df, (100,)).collect()}
    assert got == {
        1: (True, ""), 2: (False, "Status code: 200, Response: ok"), 3: (False, "Status code: 503, Response: "),
        4: (False, itk.TIMEOUT_DETAIL), 5: (False, itk.CONNECTION_DETAIL), 6: (False, "boom"),
    }
    assert itk.classify_deliveries(df, (100, 200)).filter("is_success").count() == 2


def test_authorize_and_route(spark):
    ip_header = _header(spark, "10.0.0.1")
    subs = spark.createDataFrame(
        [
            (1, T, "", "tok", ip_header, "{}"),
            (2, T, "retryJob=true", None, None, "{}"),
            (3, T, "", None, ip_header, "{}"),
            (4, T, "", "tok", "garbage", "{}"),
            (5, T, "", "wrong", ip_header, "{}"),
            (6, T + dt.timedelta(days=2), "", "tok", ip_header, "{}"),
            (7, T, "", "tok", ip_header, "{}"),
            (8, T, "", "tok", ip_header, "{}"),
        ],
        "seq bigint, received_at timestamp_ntz, query string, auth_token string, auth_id string, body string",
    )
    tokens = spark.createDataFrame(
        [("10.0.0.1", "tok", T - dt.timedelta(hours=1), T + dt.timedelta(hours=23), 0)],
        "ip string, token string, issued_at timestamp_ntz, expires_at timestamp_ntz, seq bigint",
    )
    auth = itk.authorize_submissions(subs, tokens, TEST_KEY)
    got = {r["seq"]: (r["auth_result"], r["status"], r["message"]) for r in auth.collect()}
    assert got == {
        1: ("ok", None, None), 2: ("retry_bypass", None, None),
        3: ("missing_header", 417, "Expected header values are missing"),
        4: ("bad_client_id", 401, "Access Denied"), 5: ("bad_token", 401, "Access Denied"),
        6: ("bad_token", 401, "Access Denied"), 7: ("ok", None, None), 8: ("ok", None, None),
    }
    deliveries = spark.createDataFrame(
        [(1, True, "", None), (2, False, "Status code: 503, Response: busy", None),
         (7, False, "Status code: 200, Response: ", None), (8, False, "d", "broker down")],
        "seq bigint, is_success boolean, detail string, queue_error string",
    )
    routes = {r["seq"]: (r["route"], r["status"], r["message"], r["detail"])
              for r in itk.route_submissions(auth, deliveries).collect()}
    assert routes[1] == ("delivered", 200, "Lead received", "")
    assert routes[2] == ("retry_failed", 525, "Status code: 503, Response: busy", "Status code: 503, Response: busy")
    assert routes[3] == ("rejected", 417, "Expected header values are missing", None)
    assert routes[7] == ("queued", 200, "Lead received", "Status code: 200, Response: ")
    assert routes[8][:2] == ("queue_failed", 500) and routes[8][2].endswith("broker down")


def test_recorded_intake_run(spark, tables):
    from leadflow.plans import intake_jobs

    run = intake_jobs.run_recorded(spark, tables)
    outcomes = run.outcomes
    n = spark.read.parquet(f"{tables}/submissions.parquet").select("seq").distinct().count()
    assert outcomes.count() == n == outcomes.select("seq").distinct().count()
    queued = {r["seq"] for r in outcomes.filter("route = 'queued'").collect()}
    env = run.envelopes.collect()
    assert {r["seq"] for r in env} == queued and len({r["request_id"] for r in env}) == len(env)
    side_effect_free = intake_jobs.route_submissions(spark, tables)
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(map(tuple, side_effect_free.collect()), key=key) == sorted(map(tuple, outcomes.collect()), key=key)
    accepted = outcomes.filter(F.col("auth_result").isin("ok", "retry_bypass")).count()
    assert run.deliveries.count() == accepted
    from leadflow.operators.envelopes import extract_leads
    from leadflow.sources.queue import read_queue

    published = read_queue(spark, run.queue_path)
    parsed = {r["request_id"] for r in extract_leads(published).collect()}
    leads = {r["request_id"] for r in env if json.loads(r["value"])["LeadData"].__class__ is dict}
    assert parsed == leads


# Bodies made up for the test: half a character, deep nesting, names XML forbids.
HARD_BODIES = {
    r'{"Val":"cut \ud83d"}': "<root><Val>cut \ufffd</Val></root>",
    '{"a":' * 700 + "1" + "}" * 700: None,
    '{"first name":1,"a><b":{"@x y":"q","@x y":"r"},"":2,"7":3,"ß":4}':
        '<root><first_x0020_name>1</first_x0020_name><a_x003E__x003C_b x_x0020_y="r" /><_>2</_><_x0037_>3</_x0037_><ß>4</ß></root>',
}


def test_no_single_body_stops_the_job(spark):
    from xml.etree import ElementTree

    from leadflow.operators import retry, tokens

    subs = spark.createDataFrame(list(enumerate(HARD_BODIES)), "seq bigint, body string")
    got = {r.seq: r.xml for r in itk.render_lead_xml(subs).collect()}
    for seq, want in enumerate(HARD_BODIES.values()):
        ElementTree.fromstring(got[seq])
        assert want in (None, got[seq])
    assert got[1].count("<a>") == 700

    half = r'"\ud83d"'
    requests = spark.createDataFrame([(1, None, f'{{"ip":{half},"timestamp":{half}}}')], "seq bigint, received_at timestamp_ntz, body string")
    row = tokens.validate_token_requests(requests).first()
    assert (row.status, row.ip, row.client_timestamp) == (200, "\ufffd", "\ufffd")
    answers = [("a", 200, half, None, None), ("b", 200, f'{{"message":{half}}}', None, None)]
    responses = spark.createDataFrame(answers, "request_id string, status_code int, body string, error_kind string, error string")
    assert {r.last_retry_status for r in retry.classify_retry_results(responses).collect()} == {"Success"}
