import hashlib
import random
import re

from leadflow.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, width=10):
    out = {}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            theirs = words(item)
            n = min(width, len(theirs))
            windows = {tuple(theirs[k : k + n]) for k in range(len(theirs) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(own), len(hit), len(found), digest, bool(hit))
    return out


def sample():
    rng = random.Random(7)
    vocabulary = ["Alpha", "beta", "GAMMA", "Été", "ΣΑΣ", "4", "x-ray"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.randrange(8, 30))) for i in range(12)] + [(12, items_twice := text(15)), (13, items_twice), (100, "rare pair"), (101, None), (102, "?!")]
    docs = [(i, text(rng.randrange(40))) for i in range(60)]
    docs += [(100 + i, f"{text(9)}, {item} {text(5)}... {item}") for i, (_, item) in enumerate(items)]
    docs.append((199, " ".join([text(95), items[3][1], text(700), items[5][1], text(3)])))  # windows across pieces
    return docs + [(200, None), (201, ""), (202, "!!! \n"), (203, "A rare, PAIR")], items


def test_equals_brute_force(spark, monkeypatch, tmp_path):
    docs, items = sample()
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS words", "1 AS hash").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS width").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = expected(docs, items)
    for block in (decontamination.BLOCK_WINDOWS, 40):  # the second takes several blocks
        monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
        got = decontamination.document_contamination(spark, str(tmp_path)).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(docs)


def test_clean_documents_stay_as_they_are(spark):
    docs, items = sample()
    want = {i for i, row in expected(docs, items).items() if not row[4]}
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {r.doc_id for r in decontamination.without_contaminated(frame, benchmark).collect()} == want
    assert decontamination.contamination(frame.limit(0), benchmark).count() == 0
    assert decontamination.without_contaminated(frame, benchmark.limit(0)).count() == len(docs)


def test_long_texts_cost_what_their_length_says(spark):
    item = " ".join(f"w{i}" for i in range(12))
    frame = spark.createDataFrame([(1, "a b c d " * 250_000 + item)], "doc_id long, text string")
    (row,) = decontamination.contamination(frame, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (1_000_012, 12, ["7"])
