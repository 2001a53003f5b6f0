import random
import re
from collections import Counter

from pyspark.sql import functions as F

from leadflow.llm import quality_rules


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + d for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "a b", "a b c", "a b c a b c", "a a a a", "x\n x\nx\n\nx", "\x1c é# 🙂| b"]
    texts += ["".join(rng.choices(["a ", "b ", "é\n", "c# ", " ", "\t", "dd"], k=80)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS n_words", "2 AS words")
    got = quality_rules.text_statistics(docs).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in got} == {k: statistics(t) for k, t in enumerate(texts)}


def test_learned_rules_find_poor_documents(spark):
    rng = random.Random(9)
    rows = []
    for k in range(900):
        kind = rng.choice(["good", "good", "good", "symbols", "shouting"])
        words = [f"w{rng.randrange(10**6)}" for _ in range(80)]
        if kind == "symbols":
            words = [w + "$$$" for w in words]
        if kind == "shouting":
            words = [w.upper() + "!!" for w in words]
        rows.append((k, " ".join(words), kind))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("kind") == "good").cast("int").alias("quality"))
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs, labels).collect()}
    right = sum(kept[k] == (kind == "good") for k, _, kind in rows if k >= 600)
    assert right / 300 > 0.97
    only_base = quality_rules.judge(docs, labels.limit(0)).where("kept").count()
    assert only_base == 900
    assert quality_rules.judge(docs.limit(0), labels).count() == 0


def test_rare_kind_of_poor_documents_is_told_apart(spark):
    rows = []
    for k in range(1500):
        poor = k % 40 == 0  # fewer than one quantile of all documents
        rows.append((k, " ".join(f"w{k * 80 + n}" + "|" * (poor and n % 3 == 0) for n in range(80)), int(not poor)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept = {r.doc_id for r in quality_rules.judge(docs, docs.select("doc_id", "quality")).where("kept").collect()}
    assert kept == {k for k, _, good in rows if good}
