"""Learned models: held-out quality and output rows, on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from revpulse.operators import learn
from revpulse.sources.tables import read_tables


@pytest.fixture(scope="module")
def tables(spark):
    return read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_sentiment_classifier_holdout(tables):
    model = learn.train_sentiment_model(tables.reviews)
    q = learn.holdout_accuracy(model, tables.reviews).first()
    assert q.accuracy >= 0.75 and q.accuracy > q.majority_share
    out = learn.classify_sentiment(model, tables.reviews.where(
        (F.col("star_rating").isNull() | (F.col("star_rating") == 0)) & learn._has_text()))
    rows = out.collect()
    assert len(rows) == len({r.review_id for r in rows})
    assert all(0.0 <= r.p_negative <= 1.0 and r.sentiment in learn.LABEL_NAMES for r in rows)


def test_rating_predictor_holdout(tables):
    r, p = tables.reviews, tables.products
    model = learn.train_rating_model(r, p)
    held = r.where(F.col("star_rating").between(1, 5) & learn.held_out())
    mean = r.where(F.col("star_rating").between(1, 5) & ~learn.held_out()).agg(F.avg("star_rating")).first()[0]
    scored = learn.predict_rating(model, held, p).join(held.select("review_id", "star_rating"), "review_id")
    m = scored.agg(F.sqrt(F.avg((F.col("predicted_star") - F.col("star_rating")) ** 2)).alias("rmse"),
                   F.sqrt(F.avg((F.lit(mean) - F.col("star_rating")) ** 2)).alias("base")).first()
    assert m.rmse <= 1.0 and m.rmse < m.base


def test_lexicon_expansion_returns_every_term_with_enough_evidence(spark):
    """Made-up reviews: 30 invented terms in 20 negative reviews each, and one in 19."""
    terms = [chr(ord("가") + 28 * k) * 2 for k in range(31)]
    rows = [(f"r{i}", 1, " ".join(terms[:30] if i == 19 else terms)) for i in range(20)] + [("p", 5, "하하")]
    reviews = spark.createDataFrame(rows, "review_id string, star_rating int, review_text string")
    lexicon = spark.createDataFrame([("없는말",)], "term string")
    found = learn.lexicon_expansion(reviews, lexicon).collect()
    assert sorted(r.term for r in found) == sorted(terms[:30])
    assert all((r.polarity, r.neg, r.pos) == ("negative", 20, 0) for r in found)
