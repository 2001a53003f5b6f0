"""The insults and texts here are made up for the tests."""

import random

from pyspark.sql import functions as F

from leadflow.llm import toxicity


def test_folding_undoes_disguises():
    assert toxicity.fold("You ІDI0T, m​0r0n!") == " you idiot moron "
    assert toxicity.fold(None) == toxicity.fold("") == "  "


def test_exceptions_and_length():
    matcher = toxicity.Matcher({" clow": 3.0, " clown ": 4.0, " clowder ": 0.0})
    alone = matcher.features("A clown")
    assert alone[2] == 4.0 and matcher.features("clowning")[2] == 3.0
    assert matcher.features("a clowder of cats") == (0.0, 0.0, 0.0)
    assert matcher.features("A clown " + "word " * 500)[1] < alone[1]
    assert toxicity.Matcher({}).features("clown") == (0.0, 0.0, 0.0)


def test_finds_toxic_documents_it_was_not_fitted_on(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    got = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id")
    counts = got.groupBy("toxic").agg(F.count("*").alias("n"), F.sum("predicted").alias("flagged")).collect()
    by_label = {row.toxic: row.flagged / row.n for row in counts}
    assert by_label[1] > 0.9 and by_label[0] < 0.02


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "x" * 100_000)], "doc_id long, text string").selectExpr("*", "1 AS toxic")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")
    assert [row.score for row in toxicity.score_toxicity(docs, labels).collect()] == [0.0] * 4
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
