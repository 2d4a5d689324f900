import corpus_pipeline


def test_only_texts_without_language_are_dropped(spark):
    # Texts made up for the test; three languages explain the first ones equally well.
    rows = [(1, "la casa", "es"), (2, "la casa", "it"), (3, "la casa", "pt"), (4, "La", None), (5, "12 + 3", None), (6, "", "es"), (7, None, "es")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2, 3, 4]


def test_unlabelled_documents_are_all_kept(spark):
    docs = spark.createDataFrame([(1, "la casa", None), (2, "12", None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_language(spark, docs, "").count() == 2


def test_all_stages_on_odd_documents(spark, tmp_path):
    # Documents and a benchmark item made up for the test; some columns clash with those that the stages compute.
    long_text = " ".join(f"palabra{i % 997}" for i in range(40_000))
    passage = "uno dos tres cuatro cinco seis siete ocho nueve diez once"
    rows = [
        (1, "la casa blanca está en la colina verde", "es"), (2, "la  casa blanca está en la colina verde\n", "es"), (3, None, "es"), (4, "", None),
        (5, "12 34", "es"), (6, f"hola {passage} adiós", "es"), (7, long_text, "es"), (8, f"{long_text} fin", "es"), (None, "sin número", None), (None, "sin número", None),
    ]
    docs = spark.createDataFrame([(*row, "web", 1, "clash") for row in rows], "doc_id long, text string, lang string, source string, n_chars long, lang_pred string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
    assert sorted(row.doc_id or 0 for row in found.collect()) == [0, 2, 7]
    assert all(row.n_tokens > 0 for row in found.collect())

    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
