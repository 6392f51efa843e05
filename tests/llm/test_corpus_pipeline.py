import corpus_pipeline


def test_stages_keep_the_columns_and_drop_copies(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.where("restored").count() == pieces.count() > 0.8 * docs.count()


def test_odd_rows_pass_all_stages(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("lang = 'en'").limit(30)
    rows = [(9001, None, None, None, None), (9002, "", "en", "a", 0), (9003, " \n", None, None, 2), (9004, "12 34", "en", None, 5)]
    odd = docs.unionByName(docs.limit(5)).unionByName(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").select(*docs.columns))
    for name, table in (("odd", odd), ("none", odd.where("false"))):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path / "odd")).select("doc_id").collect()}
    assert found and found <= {r.doc_id for r in docs.collect()}
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
