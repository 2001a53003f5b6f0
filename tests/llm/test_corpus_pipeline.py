import corpus_pipeline


def test_stages_hand_over_documents(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    counts = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, tables)
        assert out.dtypes == docs.dtypes
        out.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(docs.count())
        assert docs.select("doc_id").distinct().count() == counts[-1]
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_no_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_only_shortened_texts_change(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    rows = [(1, f"{passage}  end", 7, "a"), (2, f"more {passage}", 8, "b"), (3, passage, 9, None), (4, None, None, "d"), (5, "x  y", 4, "e"), (5, "x  y", 4, "e")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_chars int, n_removed string")
    got = corpus_pipeline.without_repeats(spark, docs, None)
    assert got.columns == docs.columns and got.dtypes == docs.dtypes
    want = [rows[0], (2, "more", 4, "b"), *rows[3:]]  # the third has nothing left
    assert sorted(map(tuple, got.collect())) == want


def test_documents_without_id_are_judged_by_their_texts(spark, tables):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    item = spark.read.parquet(f"{tables}/benchmark.parquet").where("length(text) > 200").first().text
    rows = [(None, text("a")), (None, "too short"), (None, text("b")), (None, f"{text('c')} {item}"), (4, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "length(text) AS n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
    assert {r.text for r in docs.collect()} == {text("a"), text("b"), text("d")}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).where("doc_id IS NULL").count() > 0
