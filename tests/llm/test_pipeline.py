"""The whole corpus pipeline on small tables."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, docs, tmp_path):
    item = "Which river runs through the old town before it reaches the northern sea near the harbour?"
    extra = docs.limit(0).unionByName(spark.createDataFrame(
        [(300, f"A quiz: {item}", "en", "s")], "doc_id long, text string, lang string, source string"), True)
    docs.unionByName(extra).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in found}
    assert all(r["lossless"] for r in found) and 5 in ids
    assert not ids & {0, 1, 2, 6, 13, 300}      # no letters, near-duplicates, and the benchmark item


def test_empty_tables(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
