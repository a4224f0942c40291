"""Rules learnt from labels, and the pipeline's rule stage. All texts and labels are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from bazaar.llm.quality_classifier import score_quality, train_quality_model
from bazaar.llm.quality_rules import judge, train_rules
from corpus_pipeline import keep_by_rules, keep_good_quality


def few_bad_among_many(spark):
    """7,000 documents; the 80 whose keys have the greatest hashes are bad."""
    random = np.random.default_rng(4)
    ids = [r.id for r in spark.range(7000).orderBy(F.xxhash64(F.col("id").cast("string"))).collect()]
    words = [f"{a}{b}" for a in ("ba", "ter", "lo", "min") for b in ("sa", "ru", "keno")]
    rows = [(id_, " ".join(w + "###" * (at >= 6920) for w in random.choice(words, 60)), int(at < 6920)) for at, id_ in enumerate(ids)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int")


def test_every_labelled_row_is_learnt_from(spark):
    rows = few_bad_among_many(spark)
    wrong = judge(rows, train_rules(rows)).where("not base_failed and kept != (quality = 1)").count()
    assert wrong < 0.02 * 7000 and judge(rows, train_rules(rows)).where("quality = 0 and kept").isEmpty()


def test_outliers_go_when_no_labelled_bad_document_is_left(spark, tmp_path):
    random = np.random.default_rng(1)
    rows = []
    for i in range(600):
        words = ["".join(random.choice(["ba", "ter", "lo", "min", "sa", "ru"], random.integers(1, 4))) for _ in range(random.integers(60, 150))]
        rows.append((i, " ".join(words if i % 4 else [w + "###" for w in words])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.where("doc_id < 400").selectExpr("doc_id", "int(doc_id % 4 > 0) quality").write.parquet(f"{tmp_path}/labels.parquet")
    left = docs.where("doc_id % 4 > 0 or doc_id >= 400")
    kept = [r.doc_id for r in keep_by_rules(spark, left, str(tmp_path)).collect()]
    assert sum(i % 4 == 0 for i in kept) < 5 and sum(i % 4 > 0 for i in kept) > 0.95 * 450


def test_rule_stage_learns_from_every_labelled_document(spark, tmp_path):
    rows = few_bad_among_many(spark)
    rows.drop("quality").write.parquet(f"{tmp_path}/documents.parquet")
    rows.drop("text").write.parquet(f"{tmp_path}/labels.parquet")
    kept = keep_by_rules(spark, rows, str(tmp_path))
    assert kept.where("quality = 0").isEmpty() and kept.count() > 0.98 * 6920


def test_classifier_learns_from_every_labelled_row(spark, tmp_path):
    rows = few_bad_among_many(spark)
    assert score_quality(rows, train_quality_model(rows)).where("predicted != quality").isEmpty()
    rows.drop("quality").write.parquet(f"{tmp_path}/documents.parquet")
    rows.drop("text").write.parquet(f"{tmp_path}/labels.parquet")
    kept = keep_good_quality(spark, rows, str(tmp_path))
    assert kept.where("quality = 0").isEmpty() and kept.count() == 6920


def test_copies_of_the_classifier_are_averaged(spark, monkeypatch):
    monkeypatch.setattr("bazaar.llm.quality_classifier.COPY_ROWS", 1000)
    rows = few_bad_among_many(spark).repartition(16)
    assert score_quality(rows, train_quality_model(rows)).where("predicted != quality").count() < 7
