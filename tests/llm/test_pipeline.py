import corpus_pipeline
from orderlens.storage import new_run_folder, write_and_read


def test_stages_keep_columns_and_only_remove_documents(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    folder = new_run_folder(spark, "test")
    docs, before = documents, {r.doc_id for r in documents.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_and_read(stage(spark, docs, odd), f"{folder}/{name}")
        assert docs.columns == documents.columns
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert after < before
        before = after
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == before
