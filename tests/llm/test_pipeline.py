import corpus_pipeline


def test_stages_keep_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns
        assert 0.8 * before < docs.count() <= before, name
        before = docs.count()
    assert docs.where(r"text rlike '[0-9a-f]{16}'").isEmpty()
    assert corpus_pipeline.tokenize(spark, docs, odd_dir).count() == before


def test_empty_and_odd_tables(documents, none, spark, odd_dir):
    for docs in (documents([(1, "some words")]), none):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs.withColumn("n_chars", docs.doc_id) if "text" in docs.columns else docs, odd_dir)
        assert docs.columns == ["doc_id", "n_tokens", "ids"]
        docs.collect()


def test_rows_with_missing_or_repeated_ids(spark, small_dir):
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("length(text) > 200").first().text
    copied = " ".join(f"word{i}" for i in range(60))
    rows = [(7, copied), (None, copied), (3, copied), (3, copied), (None, item), (5, item), (5, "a clean text with the id of another"), (8, None)]
    docs = spark.createDataFrame([(i, text, i) for i, text in rows], "doc_id long, text string, row long")
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, small_dir)
    assert single.columns == docs.columns
    assert sorted(map(tuple, single.collect()), key=str) == sorted(
        [(3, copied, 3), (5, item, 5), (5, rows[6][1], 5), (8, None, 8)], key=str)
    clean = corpus_pipeline.drop_benchmark_copies(spark, docs, small_dir)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(
        [(i, text, i) for i, text in rows if text != item], key=str)
