import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "toxicity", "line_dedup", "ngram_join", "packing"]
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(kept) < docs.count()
    assert packed.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).where("`sum(length)` <> `max(doc_tokens)`").isEmpty()
    assert corpus_pipeline.not_toxic(spark, docs, tables).columns == docs.columns
