import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadflow.llm import language_model as lm


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


def expected(docs, training):
    """Like the module's formula, with exact sets and counts rounded the same way."""
    rows = {i: tokens(t) for i, t in docs}
    single, sequences, contexts = Counter(), Counter(), Counter()
    steps = lambda own: [(*(["<start>"] * 2 + own)[k : k + 2], t) for k, t in enumerate(own)]
    for i, own in rows.items():
        if training(i):
            single.update(own)
            sequences.update(steps(own))
            contexts.update(s[:2] for s in steps(own))
    total = sum(single.values())
    base = lambda t: (single[t] + 0.5) / (total + 0.5 * (len(single) + 1))
    level = lambda n: n.bit_length()
    out = {}
    for i, own in rows.items():
        score = 0.0
        for step in steps(own):
            seen, context = level(sequences[step]), level(contexts[step[:2]])
            score += math.log10((2 ** (seen - 1) if seen else 0) + lm.PRIOR * base(step[2])) - math.log10(2**context - 1 + lm.PRIOR)
        out[i] = (len(own), sum(single[t] > 0 for t in own), total, sum(math.log10(base(t)) for t in own), score)
    return out


def test_filter_reads_counts_back():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 2**40, 20_000, dtype=np.uint64)
    counts = rng.geometric(0.3, len(keys))
    own = lm.Filters({0: lm.log_frequency_filter(keys[:10_000], counts[:10_000])}, 1)
    parts = np.zeros(10_000, np.int32)
    levels = own.levels(keys[:10_000], parts)
    exact = np.array([int(n).bit_length() for n in counts[:10_000]])
    assert (levels >= exact).all() and (levels > exact).mean() < 0.01
    assert (own.levels(keys[10_000:], parts) > 0).mean() < 0.01


@pytest.mark.parametrize("part_bytes, block_bytes", [(lm.PART_TEXT_BYTES, lm.BLOCK_BYTES), (3000, 20_000)])
def test_scores_equal_brute_force(spark, monkeypatch, part_bytes, block_bytes):
    monkeypatch.setattr(lm, "PART_TEXT_BYTES", part_bytes)
    monkeypatch.setattr(lm, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lm, "FREQUENT_SHARE", 1 / 50)
    rng = random.Random(14)
    words = ["The", "the", "a", "of\n", "Ünder"] + [f"w{k}" for k in range(60)]
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = [(k, " ".join(rng.choices(words, weights, k=rng.randrange(60)))) for k in range(300)]
    docs += [(400, None), (401, ""), (402, "entirely unseen"), (403, "x " * 5000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS n_tokens")
    got = {r.doc_id: tuple(r)[1:] for r in lm.score_texts(frame, F.col("doc_id") % 5 != 2, bits_per_entry=90).collect()}
    want = expected(docs, lambda i: i % 5 != 2)
    assert got.keys() == want.keys()
    for i in want:
        assert got[i][:3] == want[i][:3]
        assert got[i][3:] == pytest.approx(want[i][3:], rel=1e-6, abs=1e-6)


def test_beats_token_frequencies_on_held_out_documents(spark, tables):
    got = lm.document_scores(spark, tables)
    rows = got.where("held_out").collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in got.collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 1}
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_empty_table(spark):
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
