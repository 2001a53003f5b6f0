"""Failure-queue parsing, extraction, de-duplication and envelope building."""

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.operators import envelopes as env


def queue_df(spark, values):
    rows = [
        (None, None if v is None else bytearray(v if isinstance(v, bytes) else v.encode("utf-8")),
         "lead-failures", 0, i, None, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, schemas.QUEUE)


# Message values made up for the test, including deliberately broken JSON,
# a byte-order mark and invalid UTF-8.
CASES = [
    # value, parsed request_id, lead present, passes extract
    (None, None, False, False),
    ("", None, False, False),
    ("{bad", None, False, False),
    ("null", None, False, False),
    ("[]", None, False, False),
    ("{}", None, False, False),
    ('{"RequestId":"r","LeadData":null}', "r", False, False),
    ('{"LeadData":"s","RequestId":"r"}', "r", False, False),
    ('{"requestid":"r","leaddata":{"Val":"v"}}', None, False, False),
    ('{"RequestId":"r","LeadData":{}}', "r", True, True),
    ('{"RequestId":"","LeadData":{"Val":"v"}}', "", True, True),
    ('{"LeadData":{"Id":"s","Val":"v"},"RequestId":"r"}', "r", True, True),
    ('{"RequestId":7,"LeadData":{"Id":{"Sequence":12},"Val":{"a":1},"X":1}}', "7", True, True),
    ("{'RequestId':'r','LeadData':{}}", None, False, False),
    ('{"RequestId":"r","LeadData":{}} trailing', None, False, False),
    (b'\xef\xbb\xbf{"RequestId":"r","LeadData":{}}', None, False, False),
    (b'{"RequestId":"r\xff","LeadData":{}}', None, False, False),
]


def test_parse_and_extract_cases(spark):
    q = queue_df(spark, [c[0] for c in CASES])
    parsed = {r["offset"]: r for r in env.parse_envelopes(q).collect()}
    leads = {r["offset"]: r for r in env.extract_leads(q).collect()}
    for i, (value, rid, has_lead, kept) in enumerate(CASES):
        empty = value is None or len(value) == 0
        assert (i in parsed) == (not empty), value
        if not empty:
            assert parsed[i]["request_id"] == rid, value
            assert (parsed[i]["lead_data"] is not None) == has_lead, value
        assert (i in leads) == kept, value


def test_typed_values_become_json_text(spark):
    q = queue_df(spark, [CASES[12][0], CASES[11][0], CASES[9][0]])
    rows = {r["offset"]: r for r in env.extract_leads(q).collect()}
    assert rows[0]["lead_data"]["Id"]["Sequence"] == "12"
    assert json.loads(rows[0]["lead_data"]["Val"]) == {"a": 1}
    assert rows[1]["lead_data"]["Id"] is None and rows[1]["lead_data"]["Val"] == "v"
    assert rows[2]["lead_data"]["Id"] is None and rows[2]["lead_data"]["Val"] is None


def test_quarantine_reasons_and_split(spark):
    values = [None, "", "{bad", "[]", '{"LeadData":{}}', '{"RequestId":null,"LeadData":{}}',
              '{"RequestId":"r"}', '{"RequestId":"r","LeadData":"x"}', '{"RequestId":"r","LeadData":{}}']
    q = queue_df(spark, values)
    reasons = {r["offset"]: r["reason"] for r in env.quarantine_messages(q).collect()}
    assert reasons == {
        0: "empty", 1: "empty", 2: "malformed", 3: "malformed",
        4: "missing_request_id", 5: "missing_request_id", 6: "missing_lead", 7: "missing_lead",
    }
    assert env.extract_leads(q).count() + len(reasons) == len(values)


def test_latest_payload_is_greatest_partition_then_offset(spark):
    rows = [
        (None, bytearray(b'{"RequestId":"a","LeadData":{"Val":"p0o9"}}'), "t", 0, 9, None, 0),
        (None, bytearray(b'{"RequestId":"a","LeadData":{"Val":"p1o1"}}'), "t", 1, 1, None, 0),
        (None, bytearray(b'{"RequestId":"a","LeadData":{"Val":"p1o0"}}'), "t", 1, 0, None, 0),
        (None, bytearray(b'{"RequestId":"b","LeadData":{"Val":"only"}}'), "t", 3, 5, None, 0),
    ]
    q = spark.createDataFrame(rows, schemas.QUEUE)
    got = {r["request_id"]: r for r in env.latest_payloads(env.extract_leads(q)).collect()}
    assert got["a"]["lead_data"]["Val"] == "p1o1" and (got["a"]["partition"], got["a"]["offset"]) == (1, 1)
    assert got["b"]["lead_data"]["Val"] == "only"


def test_duplicates_count_distinct_leads_with_nulls_equal(spark):
    vals = ['{"RequestId":"a","LeadData":{"Val":null}}', '{"RequestId":"a","LeadData":{"Val":null}}',
            '{"RequestId":"b","LeadData":{"Val":"x"}}', '{"RequestId":"b","LeadData":{"Val":"y"}}',
            '{"RequestId":"c","LeadData":{"Val":"x"}}']
    got = {r["request_id"]: r for r in env.duplicate_messages(env.extract_leads(queue_df(spark, vals))).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"]["messages"], got["a"]["distinct_leads"]) == (2, 1)
    assert (got["b"]["messages"], got["b"]["distinct_leads"]) == (2, 2)


def test_envelope_round_trip(spark):
    bodies = [
        '{"Id":{"Sequence":"1","Source":"web","Name":"n"},"Val":"v","extra":[1,2]}',
        '{"Id":null,"Val":"a<b"}',
        "{bad",
        "[1,2]",
    ]
    subs = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "seq bigint, body string")
    built = env.build_envelopes(subs)
    rows = {r["seq"]: r for r in built.collect()}
    for r in rows.values():
        doc = json.loads(r["value"])
        assert doc["RequestId"] == r["request_id"]
        assert len(r["request_id"]) == 36 and r["request_id"] == r["request_id"].lower()
    assert json.loads(rows[0]["value"])["LeadData"]["extra"] == [1, 2]
    assert json.loads(rows[2]["value"])["LeadData"] is None
    assert json.loads(rows[3]["value"])["LeadData"] == [1, 2]
    msgs = built.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
                        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"),
                        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    back = {r["request_id"]: r for r in env.extract_leads(msgs).collect()}
    assert back[rows[0]["request_id"]]["lead_data"]["Id"]["Name"] == "n"
    assert back[rows[1]["request_id"]]["lead_data"]["Val"] == "a<b"
    again = {r["seq"]: r["request_id"] for r in env.build_envelopes(subs).collect()}
    assert again == {k: v["request_id"] for k, v in rows.items()}


def _python_parse(value: bytes):
    """Brute-force reading of one message value, straight from the rules."""
    if value is None or len(value) == 0:
        return "empty", None, None
    try:
        text = value.decode("utf-8")
        doc = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (UnicodeDecodeError, ValueError):
        return "malformed", None, None
    if not isinstance(doc, dict):
        return "malformed", None, None
    rid = doc.get("RequestId")
    if rid is not None and not isinstance(rid, str):
        rid = json.dumps(rid, separators=(",", ":"))
    lead = doc.get("LeadData")
    lead = lead if isinstance(lead, dict) else None
    if rid is None:
        return "missing_request_id", rid, lead
    if lead is None:
        return "missing_lead", rid, lead
    return None, rid, lead


def test_recorded_queue_matches_brute_force(spark, tables):
    raw = pq.read_table(f"{tables}/lead_queue.parquet").to_pylist()
    expect = {}
    for r in raw:
        reason, rid, lead = _python_parse(r["value"])
        expect[(r["partition"], r["offset"])] = (reason, rid, None if lead is None else lead.get("Val"))
    from leadflow.sources.queue import read_queue

    q = read_queue(spark, f"{tables}/lead_queue.parquet")
    got = {
        (r["partition"], r["offset"]): (r["reason"], r["request_id"], None if r["lead_data"] is None else r["lead_data"]["Val"])
        for r in env.split_messages(q).collect()
    }
    assert got.keys() == expect.keys()
    for k in expect:
        assert got[k][0] == expect[k][0], (k, got[k], expect[k])
        if expect[k][0] is None:
            assert got[k][1] == expect[k][1]
            assert got[k][2] == expect[k][2] or isinstance(expect[k][2], (dict, list, int, float))


def test_partition_summary_counts(spark, tables):
    from leadflow.sources.queue import read_queue

    q = read_queue(spark, f"{tables}/lead_queue.parquet")
    summary = env.partition_summary(q).collect()
    assert sum(r["messages"] for r in summary) == q.count()
    assert sum(r["accepted"] for r in summary) == env.extract_leads(q).count()
    for r in summary:
        assert r["accepted"] + r["rejected"] == r["messages"]


def test_publish_appends_after_existing_messages(spark, scratch):
    from leadflow.sources.queue import publish_queue, read_queue

    target = f"{scratch}/queue"
    first = spark.createDataFrame([(1, '{"LeadData":{},"RequestId":"a"}')], "seq bigint, value string")
    second = spark.createDataFrame(
        [(2, '{"LeadData":{},"RequestId":"b"}'), (3, '{"LeadData":{},"RequestId":"c"}')],
        "seq bigint, value string",
    )
    publish_queue(first, target)
    before = read_queue(spark, target).collect()
    publish_queue(second, target)
    after = read_queue(spark, target).collect()
    assert len(after) == 3 and all(r in after for r in before)
    assert min(r["offset"] for r in after if r not in before) > max(r["offset"] for r in before)
    assert all(r["key"] is None and r["topic"] == "lead-failures" for r in after)
    ids = {r["request_id"] for r in env.extract_leads(read_queue(spark, target)).collect()}
    assert ids == {"a", "b", "c"}


def test_a_named_batch_is_published_once(spark, scratch):
    import os

    from leadflow.sources.queue import publish_queue, read_queue

    target = f"{scratch}/queue"
    first = spark.createDataFrame([(i, f'{{"RequestId":"{i}"}}') for i in range(20)], "seq bigint, value string").repartition(4)
    publish_queue(first, target, batch="run-0")
    # What a try leaves that stopped before its end.
    first.selectExpr("encode(value, 'UTF-8') AS value").write.parquet(f"{target}/_unfinished")
    publish_queue(first, target, batch="run-0")
    publish_queue(first.limit(3), target, batch="run-1")
    rows = read_queue(spark, target).collect()
    assert len(rows) == 23 and len({(r["partition"], r["offset"]) for r in rows}) == 23
    assert sorted(name.split("-", 1)[1] for name in os.listdir(target) if name[0].isdigit()) == ["run-0", "run-1"]
