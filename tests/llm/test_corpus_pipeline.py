"""The whole pipeline over a small table: what each stage must keep and drop."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    extra = spark.createDataFrame([(10**6, None, None, None, None), (10**6 + 1, "", "en", "s", 0), (10**6 + 2, "12 34", "en", "s", 5)], docs.schema)
    docs = docs.unionByName(extra)
    kept = corpus_pipeline.keep_known_languages(spark, docs, sf001)
    assert kept.columns == docs.columns
    gone = docs.join(kept, "doc_id", "left_anti")
    assert {10**6, 10**6 + 1, 10**6 + 2} <= {r["doc_id"] for r in gone.select("doc_id").collect()}
    assert gone.count() < 0.02 * docs.count() + 3
    result = corpus_pipeline.run(spark, sf001)
    rows = result.select("doc_id", "n_tokens").collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) and 0.7 * docs.count() < len(rows) < docs.count()
    assert all(r["n_tokens"] >= 1 for r in rows)


def test_written_order_survives_large_later_files(spark, tmp_path):
    rows = [(i, "ab " * (1 if i < 50 else 2000 + i)) for i in range(100)]
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(path)
    got = corpus_pipeline.in_written_order(spark.read.parquet(path)).collect()
    assert [(r["position"], r["doc_id"]) for r in got] == [(i, i) for i in range(100)]


def test_clashing_column_names_and_an_empty_table(spark, sf001, tmp_path):
    names = ["score", "rejected", "lang_pred", "slot", "place", "dropped_lines", "file", "row", "start", "position", "kept"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(60)
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sf001).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert all(r[n] == f"{n}{r.doc_id}" for r in docs.collect() for n in names)
    assert corpus_pipeline.encode_documents(spark, docs, sf001).count() == docs.count() > 0
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
