"""Which texts are strict JSON, checked against Python's own reader."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadflow.functions.json_text import json_kind

# Made up for the test, most of them deliberately broken.
TEXTS = [
    None, "", " \t\n", " 　", "{}", " {\"a\": 1} ", "[]", "null", "7", '"s"', "true", "-0.5e3",
    "{'a':1}", "{a:1}", '{"a":1', '{"a":1}}', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "1,2", "1],[2",
    '1,"z":"1"', '1,"z":"1"},{"v":1', '{"a":1,}', "[1,]", "01", "+1", ".5", "1.", "NaN", "Infinity", "-Infinity",
    '"\\ud83d"', '{"a":"\\ud83d"}', '"\\x"', '"a\tb"', "/* c */ {}", "{} // c", "﻿{}", '{"a":1,"a":2}', "nul", "",
    '{"n":' + "1" * 1500 + "}", '{"a":' * 700 + "1" + "}" * 700,
]


def kind(text):
    def refuse(constant):
        raise ValueError(constant)

    if text is None or not text.strip():
        return "missing"
    try:
        value = json.loads(text, parse_constant=refuse, parse_int=str)
    except ValueError:
        return "malformed"
    return "object" if isinstance(value, dict) else "not_object"


def test_made_up_texts(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "n int, text string")
    got = dict(rows.select("n", json_kind(F.col("text"))).collect())
    assert [(TEXTS[n], got[n]) for n in sorted(got)] == [(text, kind(text)) for text in TEXTS]


@pytest.mark.parametrize("table", ["submissions", "token_requests"])
def test_recorded_bodies(spark, data_root, table):
    path = f"{data_root}/sf0.01/{table}.parquet"
    expected = {text: kind(text) for text in pq.read_table(path, columns=["body"]).column("body").to_pylist()}
    got = dict(spark.read.parquet(path).select("body", json_kind(F.col("body"))).distinct().collect())
    assert got == expected
