import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leadflow.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


ODD = ["It 's  a\x1ctest's x", "<|endoftext|>a<|startoftext|> b", "É é ΑΣ", "", None, " \t\n", "12 a1b2!?… 'll", "a\x01b \x01 c", "x" * 3000]


def test_word_by_word_equals_whole_texts(path):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices(["The", " ", "\n", "ß", "don't", "🙂", "é", "7", "'s", " "], k=60)) for _ in range(300)]
    flat, counts = packing.WordEncoder(path).encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(path)
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(ids) for ids in want]
    assert flat.tolist() == [i for ids in want for i in ids]


def test_every_id_lands_in_one_place_and_nothing_is_padded(spark, path):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "gamma"], k=int(rng.paretovariate(0.7))))[:60000]) for i in range(700)]
    rows += [(1000 + i, text) for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS step_id")
    tokenizer = Tokenizer.from_file(path)
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in rows}
    pieces = packing.pack_documents(docs.repartition(3), path).collect()
    of_doc, of_sequence, of_step = defaultdict(list), defaultdict(list), defaultdict(dict)
    for p in pieces:
        assert p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        of_doc[p.doc_id].append((p.start, p.length))
        of_sequence[p.sequence_id].append((p.offset, p.length, p.context))
        of_step[p.step_id][p.sequence_id] = p.context
    assert of_doc.keys() == ids.keys()
    for runs, full in [(of_doc[i], len(ids[i])) for i in ids] + [(s, s[0][2]) for s in of_sequence.values()]:
        at = 0
        for run in sorted(runs):
            assert run[0] == at
            at += run[1]
        assert at == full
    assert all(s[0][2] <= 4096 and (s[0][2] & (s[0][2] - 1)) == 0 for s in of_sequence.values())
    assert all(len({*own.values()}) == 1 and sum(own.values()) <= packing.STEP_TOKENS for own in of_step.values())
    # Most documents that fit a window stay whole.
    assert len(pieces) < 2 * len(rows)


def test_empty_table(spark, path):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
