"""The corpus pipeline from documents to training sequences."""

import corpus_pipeline
from pricebars.llm import cuckoo, minhash


def test_stages_keep_their_promises(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    sizes, before = [docs.count()], docs
    for name, step in corpus_pipeline.STAGES[:-1]:
        before = corpus_pipeline.stage(step(spark, before, mid_dir), name)
        assert before.columns == docs.columns
        sizes.append(before.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0]
    assert cuckoo.exact_duplicates(before).where("not kept").isEmpty()
    assert minhash.near_duplicates(before).where("not kept").isEmpty()
    packed = corpus_pipeline.pack_sequences(spark, before, mid_dir)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_run_returns_sequences(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).selectExpr("max(length)").first()[0] <= 2048
