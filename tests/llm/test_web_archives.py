import base64
import gzip
import hashlib
import io
import re

import numpy as np
import pytest

from leadflow.llm import web_archives as archives
from leadflow.llm.web_archives import read_archives, read_range, write_archives


def plain(rows, least_bytes=0):
    """What the archives should say of (page_id, url, html) rows."""
    largest = {}
    for page_id, _, html in rows:
        if page_id is not None:
            largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    out = []
    for page_id, _, html in rows:
        payload, first = (html or "").encode(), largest.get(html or "")
        revisit = len(payload) >= least_bytes and first is not None and page_id != first
        out.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(out, key=repr)


def number(name):
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def odd_pages():
    pages = [(i, f"https://pages.example/{i}", f"<p>{i % 40}</p>" * (1 + i % 7)) for i in range(600)]
    pages += [(1000 + i, None, "<b>the same</b>") for i in range(300)]
    pages += pages[:3] + [(None, "https://a.example/x y\r\nWARC-Type: none", "<p>alone</p>"), (None, None, "<b>the same</b>"), (-5, "", None), (2000, "ü", ""), (2001, "long", "éa<\r\n\r\n" * 300_000)]
    return pages


@pytest.mark.parametrize("range_bytes, least_bytes", [(20_000, 0), (1 << 20, 12)])
def test_pages_come_back_from_archives(spark, scratch, monkeypatch, range_bytes, least_bytes):
    monkeypatch.setattr(archives, "LARGEST_GROUPS", 2)
    rows = odd_pages()
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], "page_id long, url string, html string, digest string, response int").repartition(5)
    files = write_archives(df, f"{scratch}/pages", least_bytes=least_bytes)
    records = [r for r in read_archives(files, range_bytes=range_bytes).collect() if r.record_type != "warcinfo"]
    got = [(number(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to)) for r in records]
    assert sorted(got, key=repr) == plain(rows, least_bytes)
    assert not any(r.damaged for r in records)
    texts = {html or "" for _, _, html in rows}
    assert {r.payload.decode() for r in records if r.record_type == "response"} == texts
    assert all(r.payload is None for r in records if r.record_type == "revisit")


def test_archives_are_plain_gzip(spark, scratch):
    files = write_archives(spark.createDataFrame([(1, "https://a.example/", "<p>")], "page_id long, url string, html string"), scratch + "/one").collect()
    text = gzip.decompress(open(files[0].path, "rb").read()).decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: warcinfo\r\n") and "\r\nWARC-Target-URI: https://a.example/\r\n" in text


def record(number, payload):
    return archives._record("resource", {"WARC-Record-ID": str(number)}, payload)


def test_every_record_belongs_to_one_range():
    """Payloads of noise, stored as they are, with bytes that look like the start of a member."""
    random = np.random.default_rng(3)
    records = [record(i, random.bytes(int(random.integers(3000))) + b"\x1f\x8b\x08\x00" + random.bytes(50)) for i in range(60)]
    records.append(record(60, gzip.compress(b"no record")))
    data = b"".join(records)
    for size in (1, 97, 5000, len(data)):
        starts = range(0, len(data), size) if size > 1 else range(0, 9000)
        found = [r for start in starts for r in read_range(io.BytesIO(data), start, start + size)]
        assert [int(r["record_id"]) for r in found] == list(range(len(found) if size == 1 else 61))
        assert not any(r["damaged"] for r in found)


def test_damaged_records_are_marked():
    """The middle record is deliberately corrupted, the last one cut off."""
    records = [record(i, np.random.default_rng(i).bytes(400_000)) for i in range(4)]
    bad = bytearray(records[1])
    bad[300_000:300_100] = b"\0" * 100
    data = records[0] + bytes(bad) + records[2] + records[3][:-200]
    found = list(read_range(io.BytesIO(data), 0, len(data)))
    assert [(r["record_id"], r["damaged"]) for r in found] == [("0", False), ("1", True), ("2", False), ("3", True)]


def test_no_pages(spark, scratch):
    files = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/none")
    assert read_archives(files).count() == 0


def test_table_of_pages(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, archives.archived_pages(spark, tables).collect()), key=repr) == plain(rows)
