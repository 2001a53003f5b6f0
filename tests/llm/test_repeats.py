import random
import re

import numpy as np
import pytest

from leadflow.llm import repeats


def expected(docs, width):
    own = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in docs}
    first = {}
    for i in sorted(own):
        for k in range(len(own[i]) - width + 1):
            first.setdefault(tuple(own[i][k : k + width]), i)
    out = {}
    for i, words in own.items():
        gone = {k + d for k in range(len(words) - width + 1) if first[tuple(words[k : k + width])] < i for d in range(width)}
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def sample():
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choices(["a", "b", "Cé", "d\x1c", "e\n", "f,"], k=n))
    shared = [text(30) for _ in range(4)]
    docs = [(i, " ".join([text(rng.randrange(15)), rng.choice(shared), text(rng.randrange(15))])) for i in range(120)]
    docs += [(200 + i, shared[0]) for i in range(60)]
    docs += [(300, None), (301, ""), (302, " \n "), (303, "a b c"), (304, (text(13) + " ") * 3), (305, text(20_000))]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("group", [repeats.GROUP_SUFFIXES, 500])
def test_equals_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP_SUFFIXES", group)
    docs = sample()
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS windows", "2 AS n_words").repartition(5)
    for width in (13, 6):
        got = repeats.remove_repeats(frame, width).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected(docs, width) and len(got) == len(docs)


def test_empty_table_and_repeated_rows(spark):
    words = " ".join(map(str, range(20)))
    frame = spark.createDataFrame([(1, words), (1, words)], "doc_id long, text string")
    assert [r.n_removed for r in repeats.remove_repeats(frame).collect()] == [0, 0]
    assert repeats.remove_repeats(frame.limit(0)).count() == 0


def test_fewer_words_than_a_window(spark):
    frame = spark.createDataFrame([(1, "a b"), (2, "a b")], "doc_id long, text string").coalesce(1)
    assert [tuple(r)[1:] for r in repeats.remove_repeats(frame).collect()] == [(2, 0, "a b")] * 2


def test_documents_without_id_come_last(spark):
    passage = " ".join(map(str, range(20)))
    rows = [(None, f"a {passage}"), (7, f"{passage} b"), (None, "c d"), (None, None)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, 21, 20, "a"), (7, 21, 0, f"{passage} b"), (None, 2, 0, "c d"), (None, 0, 0, "")]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_one_row_for_each_document_however_many_groups(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_SUFFIXES", 100)
    passage = [str(k) for k in range(200)]
    docs = [(i, " ".join([f"own{i}"] * i + passage)) for i in range(20)]
    found = repeats.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    assert sorted((r.doc_id, *np.frombuffer(r.passages, "<i4")) for r in found) == [(i, i, i + 187) for i in range(1, 20)]
