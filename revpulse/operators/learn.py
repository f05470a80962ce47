"""Models learned from rated reviews with Spark ML.

Features are the regex tokens of the text hashed into a sparse vector and
weighted by IDF; training and scoring run as distributed Spark ML stages.
Reviews whose ID ends in hex digit 0 are held out of training so quality can
be measured on them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    HashingTF,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.functions.text import regex_tokens, trim_unicode
from revpulse.operators.reports import attach_row, keyword_rows, match_terms

LABEL_NAMES = ("negative", "neutral", "positive")
def held_out() -> F.Column:
    """Rated reviews kept out of training: IDs ending in hex digit 0."""
    return F.col("review_id").endswith("0")


def stem_features(text: F.Column | str) -> F.Column:
    """Hangul chunks plus their two- and three-syllable prefixes.

    Korean attaches particles and endings to the stem, so a chunk's first
    syllables carry the word ('최악이에요' -> '최악'); the prefixes let the
    model share evidence across inflected forms.
    """
    tok = regex_tokens(text, stopwords=())
    return F.flatten(F.array(
        tok,
        F.transform(tok, lambda t: F.concat(F.lit("2:"), F.substring(t, 1, 2))),
        F.transform(tok, lambda t: F.concat(F.lit("3:"), F.substring(t, 1, 3)))))


def _text_tokens(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("tokens", stem_features("review_text"))


def _has_text() -> F.Column:
    return F.col("review_text").isNotNull() & (trim_unicode("review_text") != "")


def rating_class(star: F.Column) -> F.Column:
    """0 negative (1-2 stars), 1 neutral (3), 2 positive (4-5)."""
    return (F.when(star <= 2, F.lit(0.0)).when(star == 3, F.lit(1.0)).otherwise(F.lit(2.0)))


def _text_features(num_features: int) -> list:
    return [HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features, binary=True),
            IDF(inputCol="tf", outputCol="features", minDocFreq=3)]


def train_sentiment_model(reviews: DataFrame, num_features: int = 1 << 12, reg: float = 0.2):
    """Fit tokens -> TF-IDF -> multinomial logistic regression on rated text."""
    rated = _text_tokens(reviews.where(F.col("star_rating").between(1, 5) & _has_text() & ~held_out()))
    train = rated.withColumn("label", rating_class(F.col("star_rating")))
    lr = LogisticRegression(maxIter=50, regParam=reg, elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[*_text_features(num_features), lr]).fit(train)


def classify_sentiment(model, reviews: DataFrame) -> DataFrame:
    """(review_id, sentiment, p_negative) from a fitted sentiment model."""
    scored = model.transform(_text_tokens(reviews))
    names = F.array(*[F.lit(n) for n in LABEL_NAMES])
    return scored.select(
        "review_id",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("sentiment"),
        vector_to_array("probability")[0].alias("p_negative"))


def sentiment_classifier(reviews: DataFrame) -> DataFrame:
    """Label unrated blog posts with a model learned from rated shop reviews."""
    model = train_sentiment_model(reviews)
    unrated = reviews.where((F.col("star_rating").isNull() | (F.col("star_rating") == 0)) & _has_text())
    return classify_sentiment(model, unrated)


def holdout_accuracy(model, reviews: DataFrame) -> DataFrame:
    """Accuracy and majority-label share on held-out rated reviews."""
    held = reviews.where(F.col("star_rating").between(1, 5) & _has_text() & held_out()) \
        .withColumn("label", rating_class(F.col("star_rating")))
    pred = model.transform(_text_tokens(held))
    majority = pred.groupBy("label").count().agg(F.max("count").alias("m"))
    acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                   F.count(F.lit(1)).alias("n"))
    return attach_row(acc, majority).select("accuracy", (F.col("m") / F.col("n")).alias("majority_share"))


def _rating_rows(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return _text_tokens(reviews.join(products.select("product_id", "category"), "product_id", "left")) \
        .withColumn("category", F.coalesce("category", F.lit("(none)")))


def train_rating_model(reviews: DataFrame, products: DataFrame, num_features: int = 1 << 12,
                       reg: float = 0.8):
    """Fit TF-IDF tokens plus one-hot category -> linear regression on stars."""
    rated = reviews.where(F.col("star_rating").between(1, 5) & ~held_out()) \
        .join(products.select("product_id"), "product_id", "left_semi")  # only known products teach
    rows = _rating_rows(rated, products)
    rows = rows.withColumn("label", F.col("star_rating").cast("double"))
    stages = [*_text_features(num_features),
              StringIndexer(inputCol="category", outputCol="cat_idx", handleInvalid="keep"),
              OneHotEncoder(inputCol="cat_idx", outputCol="cat_vec", handleInvalid="keep"),
              VectorAssembler(inputCols=["features", "cat_vec"], outputCol="x"),
              LinearRegression(featuresCol="x", labelCol="label", regParam=reg, maxIter=30)]
    return Pipeline(stages=stages).fit(rows)


def predict_rating(model, reviews: DataFrame, products: DataFrame) -> DataFrame:
    scored = model.transform(_rating_rows(reviews, products))
    return scored.select("review_id", F.least(F.greatest("prediction", F.lit(1.0)), F.lit(5.0))
                         .alias("predicted_star"))


def rating_predictor(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Predicted star rating for reviews without one."""
    model = train_rating_model(reviews, products)
    unrated = reviews.where(F.col("star_rating").isNull() | (F.col("star_rating") == 0))
    return predict_rating(model, unrated, products)


def topic_clusters(keywords: DataFrame, reviews: DataFrame, k: int = 8, top_terms: int = 10,
                   seed: int = 11, max_iter: int = 20) -> DataFrame:
    """LDA topics over review keyword counts: (topic, reviews, top_keywords).

    Each review is assigned its most probable topic; a topic is described by
    its heaviest keywords.
    """
    rows = keyword_rows(keywords, reviews.select("review_id"))
    docs = rows.groupBy("review_id").agg(F.collect_list("keyword").alias("kw"))
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], "topic int, reviews bigint, top_keywords array<string>")
    words = rows.select("keyword").distinct().count()  # all of them, so that no review is left without any
    cv = CountVectorizer(inputCol="kw", outputCol="features", minDF=1, vocabSize=words).fit(docs)
    vec = cv.transform(docs)
    model = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online").fit(vec)
    vocabulary = cv.vocabulary
    topics = docs.sparkSession.createDataFrame(
        [(r["topic"], [vocabulary[i] for i in r["termIndices"]]) for r in model.describeTopics(top_terms).collect()],
        "topic int, top_keywords array<string>")
    dist = vector_to_array(F.col("topicDistribution"))
    assigned = model.transform(vec).select(
        "review_id", F.array_position(dist, F.array_max(dist)).cast("int").alias("p"))
    counts = assigned.groupBy((F.col("p") - 1).alias("topic")).agg(F.count(F.lit(1)).alias("reviews"))
    return topics.join(counts, "topic", "left").select(
        "topic", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"), "top_keywords")


def lexicon_expansion(reviews: DataFrame, lexicon: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Candidate new lexicon terms from rated reviews, by smoothed log odds.

    Tokens of 1-2 star reviews count as negative evidence and of 4-5 star
    reviews as positive.  Tokens that already contain a listed term are
    skipped.  Returns every term found in ``min_reviews`` rated reviews or more:
    (term, polarity, neg, pos, log_odds).
    """
    rated = reviews.where(F.col("star_rating").isin(1, 2, 4, 5)) \
        .select("review_id", F.when(F.col("star_rating") <= 2, F.lit("negative"))
                .otherwise(F.lit("positive")).alias("side"),
                F.array_distinct(regex_tokens("review_text", stopwords=())).alias("t"))
    totals = rated.groupBy().agg(F.count_if(F.col("side") == "negative").alias("n_neg"),
                                 F.count_if(F.col("side") == "positive").alias("n_pos"))
    tok = rated.select("side", F.explode("t").alias("term")).groupBy("term").agg(
        F.count_if(F.col("side") == "negative").alias("neg"),
        F.count_if(F.col("side") == "positive").alias("pos"))
    tok = tok.where(F.col("neg") + F.col("pos") >= min_reviews)
    known = match_terms(tok.select(F.col("term").alias("cand")),
                        lexicon.select("term").distinct(), fold_case=False, column="cand") \
        .select(F.col("cand").alias("term")).distinct()
    tok = tok.join(known, "term", "left_anti")
    tok = attach_row(tok, totals)
    half = F.lit(0.5)
    lo = (F.log((F.col("neg") + half) / (F.col("n_neg") - F.col("neg") + half))
          - F.log((F.col("pos") + half) / (F.col("n_pos") - F.col("pos") + half)))
    return tok.select("term", F.when(lo > 0, F.lit("negative")).otherwise(F.lit("positive")).alias("polarity"),
                      F.col("neg").cast("long"), F.col("pos").cast("long"), lo.alias("log_odds"))
