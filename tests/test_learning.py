"""Predictions are probabilities for exactly the held-out examples and beat chance."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from bazaar.plans import learning
from bazaar.plans.warehouse import Warehouse

from conftest import data_dir


def auc(labels: pd.Series, scores: pd.Series) -> float:
    ranks = scores.rank()
    pos = int(labels.sum())
    neg = len(labels) - pos
    return float((ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg))


def test_text_classifier_on_held_out_reviews(spark):
    root = data_dir("sf0.01")
    out = learning.classify_review_text(spark, root)
    reviews = Warehouse(spark, root).silver("order_reviews").where(
        F.col("review_comment_message").isNotNull() & (F.col("review_comment_message") != ""))
    held = reviews.where(learning.held_out("review_id"))
    joined = out.join(held.select("review_id", (F.col("review_score") <= 2).cast("int").alias("y")),
                      "review_id").toPandas()
    assert len(joined) == held.count() == out.count()
    assert joined.probability.between(0, 1).all()
    assert auc(joined.y, joined.probability) > 0.8


def test_segments_cover_every_buyer(spark):
    out = learning.customer_segments(spark, data_dir("odd"))
    assert out.where(F.col("segment").isNull()).count() == 0
    assert out.select("customer_unique_id").distinct().count() == out.count()
