"""Further analyses of the stored tables: labels, keywords, lags, products.

The same shape recurs: aggregate reviews per product_id (or keyword rows per
keyword) first, so the shuffle carries partial results rather than rows,
then join the small result to products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revpulse.functions.dates import month_label, utc_date, week_label, week_start
from revpulse.functions.numeric import round_ratio_half_up
from revpulse.functions.text import has_hangul, trim_unicode
from revpulse.operators.ingest import WHITE_SPACE_CLASS_SQL
from revpulse.operators.reports import attach_row, keyword_rows
from revpulse.operators.text import with_lexicon_label

def _rated() -> Column:
    """Shop ratings 1 to 5; 0 (blog posts) and NULL are not ratings."""
    return F.col("star_rating").between(1, 5)


def category_sentiment_monthly(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Label counts, pending reviews and negative share per category and month."""
    dated = reviews.where(F.col("review_date").isNotNull())
    labels = ["positive", "negative", "neutral"]
    pre = dated.groupBy("product_id", month_label("review_date").alias("year_month")).agg(
        *[F.count_if(F.col("sentiment") == lab).alias(lab) for lab in labels],
        F.count_if(F.col("sentiment").isNull()).alias("pending"))
    agg = pre.join(products.select("product_id", "category"), "product_id") \
        .groupBy("category", "year_month").agg(
            *[F.sum(c).cast("long").alias(c) for c in labels + ["pending"]])
    labelled = F.col("positive") + F.col("negative") + F.col("neutral")
    return agg.withColumn("neg_share", F.when(labelled > 0, F.col("negative") / labelled))


def product_scorecard(products: DataFrame, reviews: DataFrame, keywords: DataFrame) -> DataFrame:
    """One row per product: volume, ratings, negatives, last date, top keyword."""
    per = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(_rated()).alias("rated"),
        F.avg(F.when(_rated(), F.col("star_rating"))).alias("avg_star"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
        F.max("review_date").alias("last_review_date"))
    kw = keyword_rows(keywords, reviews, ["product_id"]) \
        .groupBy("product_id", "keyword").agg(F.count(F.lit(1)).alias("n"))
    top = kw.groupBy("product_id").agg(
        F.min_by("keyword", F.struct((-F.col("n")).alias("o"), F.col("keyword"))).alias("top_keyword"))
    out = products.select("product_id").join(per, "product_id", "left") \
        .join(top, "product_id", "left")
    return out.select(
        "product_id",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        F.coalesce("rated", F.lit(0)).cast("long").alias("rated"),
        "avg_star",
        F.coalesce("negative", F.lit(0)).cast("long").alias("negative"),
        "last_review_date", "top_keyword")


def top_keywords_per_category(keywords: DataFrame, reviews: DataFrame, products: DataFrame,
                              k: int = 10) -> DataFrame:
    """The ``k`` keywords held by most reviews in each category, ranked."""
    per = keyword_rows(keywords, reviews, ["product_id"]) \
        .groupBy("product_id", "keyword").agg(F.count(F.lit(1)).alias("n"))
    cat = per.join(products.select("product_id", "category"), "product_id") \
        .groupBy("category", "keyword").agg(F.sum("n").cast("long").alias("reviews"))
    w = Window.partitionBy("category").orderBy(F.desc("reviews"), F.asc("keyword"))
    return cat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("category", "rank", "keyword", "reviews")


def keyword_monthly_trend(keywords: DataFrame, reviews: DataFrame) -> DataFrame:
    """Dated reviews holding each keyword, per month of review date."""
    dated = reviews.where(F.col("review_date").isNotNull()) \
        .select("review_id", month_label("review_date").alias("ym"))
    return keyword_rows(keywords, dated, ["ym"]).groupBy("keyword", "ym") \
        .agg(F.count(F.lit(1)).alias("cnt"))


def negative_keyword_lift(keywords: DataFrame, reviews: DataFrame, min_total: int = 10) -> DataFrame:
    """Smoothed log odds of a keyword in negative versus positive reviews."""
    totals = reviews.agg(F.count_if(F.col("sentiment") == "negative").alias("n_neg"),
                         F.count_if(F.col("sentiment") == "positive").alias("n_pos"))
    labelled = reviews.where(F.col("sentiment").isin("negative", "positive"))
    per = keyword_rows(keywords, labelled, ["sentiment"]).groupBy("keyword").agg(
        F.count_if(F.col("sentiment") == "negative").alias("neg"),
        F.count_if(F.col("sentiment") == "positive").alias("pos"))
    per = per.where(F.col("neg") + F.col("pos") >= min_total)
    out = attach_row(per, totals)
    half = F.lit(0.5)
    log_odds = (F.log((F.col("neg") + half) / (F.col("n_neg") - F.col("neg") + half))
                - F.log((F.col("pos") + half) / (F.col("n_pos") - F.col("pos") + half)))
    return out.select("keyword", F.col("neg").cast("long"), F.col("pos").cast("long"),
                      log_odds.alias("log_odds"))


def keyword_cooccurrence(keywords: DataFrame, reviews: DataFrame, min_support: int = 50) -> DataFrame:
    """Keyword pairs held together by at least ``min_support`` reviews.

    A pair can only reach the support if each of its keywords does, so
    keywords below it are removed before pairs are formed (the a-priori
    rule); pair counts are partially aggregated before their shuffle.
    """
    rows = keyword_rows(keywords, reviews)
    frequent = rows.groupBy("keyword").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= min_support).select("keyword")
    kept = rows.join(frequent, "keyword", "left_semi").select("review_id", "keyword")
    a = kept.withColumnRenamed("keyword", "keyword_a")
    b = kept.withColumnRenamed("keyword", "keyword_b")
    pairs = a.join(b, "review_id").where(F.col("keyword_a") < F.col("keyword_b"))
    return pairs.groupBy("keyword_a", "keyword_b").agg(F.count(F.lit(1)).alias("reviews")) \
        .where(F.col("reviews") >= min_support)


def rolling_negative_share(reviews: DataFrame, products: DataFrame, weeks: int = 4) -> DataFrame:
    """Per category and review week, negative share over the last ``weeks`` weeks."""
    r = reviews.where(F.col("review_date").isNotNull() & F.col("sentiment").isNotNull())
    pre = r.groupBy("product_id", week_start("review_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"))
    per = pre.join(products.select("product_id", "category"), "product_id") \
        .groupBy("category", "week_start").agg(F.sum("labelled").alias("labelled"),
                                               F.sum("negative").alias("negative"))
    w = Window.partitionBy("category").orderBy(F.unix_date("week_start")) \
        .rangeBetween(-7 * (weeks - 1), 0)
    out = per.select("category", "week_start",
                     F.sum("labelled").over(w).cast("long").alias("labelled_4w"),
                     F.sum("negative").over(w).cast("long").alias("negative_4w"))
    return out.withColumn("neg_share_4w", F.col("negative_4w") / F.col("labelled_4w"))


def helpful_weighted_sentiment(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, negative share of labels weighted by 1 + helpful count."""
    weight = F.lit(1) + F.coalesce(F.col("helpful_cnt"), F.lit(0))
    per = reviews.where(F.col("sentiment").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.sum(F.when(F.col("sentiment") == "negative", weight).otherwise(F.lit(0))).alias("wn"),
        F.sum(weight).alias("w"))
    per = per.join(products.select("product_id"), "product_id", "left_semi")
    return per.select("product_id", F.col("labelled").cast("long"),
                      (F.col("wn") / F.col("w")).alias("weighted_neg_share"))


def orphan_report(reviews: DataFrame, products: DataFrame, keywords: DataFrame) -> DataFrame:
    """References that point nowhere, counted per missing ID."""
    rp = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows")) \
        .join(products.select("product_id"), "product_id", "left_anti") \
        .select(F.lit("review_product").alias("kind"), F.col("product_id").alias("ref"), "rows")
    kr = keywords.groupBy("review_id").agg(F.count(F.lit(1)).alias("rows")) \
        .join(reviews.select("review_id"), "review_id", "left_anti") \
        .select(F.lit("keyword_review").alias("kind"), F.col("review_id").alias("ref"), "rows")
    return rp.unionByName(kr)


def brand_rating_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per brand: reviews, rated reviews, mean rating and low-rating share."""
    pre = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(_rated()).alias("rated"),
        F.sum(F.when(_rated(), F.col("star_rating"))).alias("stars"),
        F.count_if(F.col("star_rating").isin(1, 2)).alias("low"))
    per = pre.join(products.select("product_id", "brand"), "product_id") \
        .groupBy("brand").agg(*[F.sum(c).alias(c) for c in ["reviews", "rated", "stars", "low"]])
    rated = F.col("rated")
    return per.select("brand", F.col("reviews").cast("long"), rated.cast("long").alias("rated"),
                      F.when(rated > 0, F.col("stars") / rated).alias("avg_star"),
                      F.when(rated > 0, F.lit(100.0) * F.col("low") / rated).alias("low_pct"))


def top_rated_products(reviews: DataFrame, products: DataFrame, min_rated: int = 20,
                       k: int = 5) -> DataFrame:
    """The ``k`` best rated products per category with enough rated reviews."""
    per = reviews.where(_rated()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rated"), F.avg("star_rating").alias("avg_star")) \
        .where(F.col("rated") >= min_rated)
    per = per.join(products.select("product_id", "category"), "product_id")
    w = Window.partitionBy("category").orderBy(F.desc("avg_star"), F.desc("rated"), F.asc("product_id"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("category", "rank", "product_id", F.col("rated").cast("long"), "avg_star")


def source_mix_monthly(reviews: DataFrame, products: DataFrame, targets: DataFrame) -> DataFrame:
    """Blog-search versus shop reviews per category and collection month."""
    pre = reviews.groupBy("product_id", month_label(utc_date("collected_at")).alias("collected_ym")) \
        .agg(F.count(F.lit(1)).alias("n"))
    cats = targets.select(F.col("category").alias("product_id")).distinct() \
        .withColumn("_blog", F.lit(True))
    known = products.select("product_id", F.col("category").alias("_pcat"),
                            F.lit(True).alias("_known"))
    tagged = pre.join(cats, "product_id", "left").join(known, "product_id", "left")
    is_blog = F.coalesce(F.col("_blog"), F.lit(False))
    # Shop reviews of a missing product have no category and drop out.
    tagged = tagged.where(is_blog | F.col("_known").isNotNull()) \
        .withColumn("category", F.when(is_blog, F.col("product_id")).otherwise(F.col("_pcat")))
    out = tagged.groupBy("category", "collected_ym").agg(
        F.sum(F.when(is_blog, F.col("n")).otherwise(F.lit(0))).cast("long").alias("blog"),
        F.sum(F.when(~is_blog, F.col("n")).otherwise(F.lit(0))).cast("long").alias("shop"))
    return out.withColumn("blog_share", F.col("blog") / (F.col("blog") + F.col("shop")))


def quantiles_from_counts(counts: DataFrame, group: list[str], value: str, count: str,
                          qs: dict[str, float]) -> DataFrame:
    """Exact quantiles (value at 1-based rank ceil(q * n)) from value counts.

    Input has one row per (group, value) with its count, so the window over
    each group is as long as its number of distinct values, not its rows.
    """
    w = Window.partitionBy(*group).orderBy(value)
    cum = counts.withColumn("_cum", F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_n", F.sum(count).over(Window.partitionBy(*group)))
    aggs = []
    for name, q in qs.items():
        rank = F.greatest(F.ceil(F.col("_n") * F.lit(q)), F.lit(1))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    return cum.groupBy(*group).agg(F.max("_n").cast("long").alias("n"), *aggs)


def _lags(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """(category, lag, n): collection lag in days, counted per category."""
    dated = reviews.where(F.col("review_date").isNotNull())
    lag = F.datediff(utc_date("collected_at"), F.col("review_date"))
    pre = dated.groupBy("product_id", lag.alias("lag")).agg(F.count(F.lit(1)).alias("n"))
    return pre.join(products.select("product_id", "category"), "product_id") \
        .groupBy("category", "lag").agg(F.sum("n").alias("n"))


def collection_lag(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: dated reviews, future-dated ones and lag statistics."""
    lags = _lags(reviews, products)
    basic = lags.groupBy("category").agg(
        F.sum("n").cast("long").alias("dated"),
        F.sum(F.when(F.col("lag") < 0, F.col("n")).otherwise(F.lit(0))).cast("long").alias("future"),
        F.min(F.when(F.col("lag") >= 0, F.col("lag"))).alias("min_lag"),
        F.max(F.when(F.col("lag") >= 0, F.col("lag"))).alias("max_lag"),
        (F.sum(F.when(F.col("lag") >= 0, F.col("lag") * F.col("n")))
         / F.sum(F.when(F.col("lag") >= 0, F.col("n")))).alias("mean_lag"))
    med = quantiles_from_counts(lags.where(F.col("lag") >= 0), ["category"], "lag", "n",
                                {"median_lag": 0.5}).select(F.col("category").alias("_c"), "median_lag")
    # Category is kept as stored, NULL included, so the join is null-safe.
    joined = basic.join(med, basic["category"].eqNullSafe(med["_c"]), "left")
    return joined.select(
        "category", "dated", "future", F.col("min_lag").cast("int"), F.col("max_lag").cast("int"),
        F.col("mean_lag").cast("double"), F.col("median_lag").cast("int"))


def approx_lag_quantiles(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """50th, 90th and 99th percentile of non-negative lags per category.

    Lags are whole days, so counting each (category, lag) first makes the
    exact quantile as cheap as a sketch; the result is exact.
    """
    lags = _lags(reviews, products).where(F.col("lag") >= 0)
    q = quantiles_from_counts(lags, ["category"], "lag", "n", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select("category", "n", *[F.col(c).cast("int") for c in ["p50", "p90", "p99"]])


def late_review_months(reviews: DataFrame, products: DataFrame, min_months: int = 2) -> DataFrame:
    """Reviews collected ``min_months`` or more months after their review month."""
    dated = reviews.where(F.col("review_date").isNotNull())
    c = utc_date("collected_at")
    months_late = (F.year(c) * 12 + F.month(c)) - (F.year("review_date") * 12 + F.month("review_date"))
    late = dated.where(months_late >= min_months)
    pre = late.groupBy("product_id", month_label(c).alias("collected_ym"),
                       month_label("review_date").alias("ym")).agg(F.count(F.lit(1)).alias("n"))
    return pre.join(products.select("product_id", "category"), "product_id") \
        .groupBy("category", "collected_ym").agg(F.sum("n").cast("long").alias("late"),
                                                 F.min("ym").alias("earliest_ym"))


def pending_backlog(reviews: DataFrame) -> DataFrame:
    """Reviews awaiting a label per collection week, with the oldest one."""
    return reviews.where(F.col("sentiment").isNull()) \
        .groupBy(week_label(utc_date("collected_at")).alias("week")) \
        .agg(F.count(F.lit(1)).alias("pending"), F.min("collected_at").alias("oldest"))


def text_anomalies(reviews: DataFrame, max_chars: int = 5000) -> DataFrame:
    """(review_id, reason) for missing, blank, long, padded or non-Hangul text."""
    t = F.col("review_text")
    trimmed = trim_unicode(t)
    reasons = F.array(
        F.when(t.isNull(), F.lit("null_text")),
        F.when(t.isNotNull() & (trimmed == ""), F.lit("blank")),
        F.when(F.length(t) > max_chars, F.lit("too_long")),
        F.when(t.isNotNull() & (t != trimmed), F.lit("padded")),
        F.when(t.isNotNull() & (trimmed != "") & ~has_hangul(t), F.lit("no_hangul")),
    )
    return reviews.select("review_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))


def exact_duplicate_texts(reviews: DataFrame) -> DataFrame:
    """Groups of two or more reviews with identical trimmed text.

    Rows are grouped by a SHA-256 digest of the text, so the shuffle carries
    32 bytes per review instead of texts of up to tens of thousands of chars.
    """
    trimmed = trim_unicode("review_text")
    r = reviews.select("review_id", trimmed.alias("t")).where(F.col("t").isNotNull() & (F.col("t") != ""))
    g = r.groupBy(F.sha2("t", 256).alias("h")).agg(
        F.min("review_id").alias("group_id"),
        F.sort_array(F.collect_list("review_id")).alias("review_ids"),
        F.count(F.lit(1)).alias("n"))
    return g.where(F.col("n") >= 2).select("group_id", "review_ids", "n")


def emerging_keywords(keywords: DataFrame, reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Keywords first seen in the latest month with data and already common there."""
    per = keyword_monthly_trend(keywords, reviews)
    latest = per.agg(F.max("ym").alias("m"))
    stats = per.groupBy("keyword").agg(F.min("ym").alias("first_ym"),
                                       F.max_by("cnt", "ym").alias("last_cnt"))
    out = attach_row(stats, latest)
    return out.where((F.col("first_ym") == F.col("m")) & (F.col("last_cnt") >= min_reviews)) \
        .select("keyword", F.col("last_cnt").cast("long").alias("reviews"))


def label_drift(reviews: DataFrame, lexicon) -> DataFrame:
    """Stored label against the current lexicon's label, counted."""
    r = reviews.select("review_id", "review_text", F.col("sentiment").alias("stored_sentiment"))
    labelled = with_lexicon_label(r, lexicon)
    return labelled.groupBy("stored_sentiment", F.col("sentiment").alias("new_sentiment")) \
        .agg(F.count(F.lit(1)).alias("cnt"))


def rating_label_agreement(reviews: DataFrame, lexicon) -> DataFrame:
    """Star rating against lexicon label, with each label's share of a rating."""
    r = reviews.where(_rated()).select("review_id", "review_text", "star_rating")
    per = with_lexicon_label(r, lexicon).groupBy("star_rating", "sentiment") \
        .agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy("star_rating"))
    return per.select("star_rating", "sentiment", "cnt",
                      round_ratio_half_up(F.col("cnt"), total, 1, scale=100).alias("pct"))


def keyword_heavy_hitters(keywords: DataFrame, reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Keywords holding at least ``share`` of all keyword rows.

    Counts are exact: per-keyword partial aggregation shrinks the table to
    its vocabulary before the shuffle, which is cheaper than a sketch here.
    """
    per = keyword_rows(keywords, reviews).groupBy("keyword").agg(F.count(F.lit(1)).alias("c"))
    total = per.agg(F.sum("c").alias("t"))
    out = attach_row(per, total)
    return out.where(F.col("c") >= F.lit(share) * F.col("t")).select(
        "keyword", F.col("c").cast("double").alias("approx_rows"),
        (F.col("c") / F.col("t")).alias("share"))


def sampled_review_audit(reviews: DataFrame, products: DataFrame, k: int = 100,
                         seed: int = 7) -> DataFrame:
    """A seeded uniform sample of up to ``k`` reviews per category.

    Each review gets a pseudo-random key from a hash of its ID and the seed,
    so the sample does not depend on partitioning; the per-category top-k is
    planned as a window group limit that trims each partition before the
    shuffle, so a large category never moves whole.
    """
    r = reviews.select("review_id", "product_id", "sentiment") \
        .join(products.select("product_id", "category"), "product_id")
    key = F.xxhash64(F.lit(seed), F.col("review_id"))
    w = Window.partitionBy("category").orderBy(key, F.col("review_id"))
    return r.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k) \
        .select("category", "review_id", "sentiment")


# ---- reference SQL (DuckDB) for the analyses above ------------------------


_KW_ROWS = """k AS (SELECT DISTINCT kk.review_id, kk.keyword, r.product_id, r.sentiment, r.review_date
  FROM review_keywords kk JOIN reviews r ON kk.review_id = r.review_id)"""
_UTC_DATE = "CAST(timezone('UTC', collected_at) AS DATE)"

CATEGORY_SENTIMENT_MONTHLY_SQL = """
SELECT p.category, strftime(r.review_date, '%Y-%m') AS year_month,
  CAST(count(*) FILTER (WHERE sentiment = 'positive') AS BIGINT) AS positive,
  CAST(count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS negative,
  CAST(count(*) FILTER (WHERE sentiment = 'neutral') AS BIGINT) AS neutral,
  CAST(count(*) FILTER (WHERE sentiment IS NULL) AS BIGINT) AS pending,
  count(*) FILTER (WHERE sentiment = 'negative')
    / nullif(count(*) FILTER (WHERE sentiment IN ('positive', 'negative', 'neutral')), 0) AS neg_share
FROM reviews r JOIN products p ON r.product_id = p.product_id
WHERE r.review_date IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_SCORECARD_SQL = f"""
WITH {_KW_ROWS},
kc AS (SELECT product_id, keyword, count(*) AS n FROM k GROUP BY 1, 2),
top AS (SELECT product_id, arg_min(keyword, (-n, keyword)) AS top_keyword FROM kc GROUP BY 1),
per AS (
  SELECT product_id, count(*) AS reviews,
         count(*) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS rated,
         avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS avg_star,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative,
         max(review_date) AS last_review_date
  FROM reviews GROUP BY 1)
SELECT p.product_id, CAST(coalesce(per.reviews, 0) AS BIGINT) AS reviews,
       CAST(coalesce(per.rated, 0) AS BIGINT) AS rated, per.avg_star,
       CAST(coalesce(per.negative, 0) AS BIGINT) AS negative, per.last_review_date, top.top_keyword
FROM products p LEFT JOIN per ON p.product_id = per.product_id
LEFT JOIN top ON p.product_id = top.product_id
"""

TOP_KEYWORDS_PER_CATEGORY_SQL = f"""
WITH {_KW_ROWS},
c AS (SELECT p.category, k.keyword, count(*) AS reviews
      FROM k JOIN products p ON k.product_id = p.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY reviews DESC, keyword) AS rank FROM c)
SELECT category, CAST(rank AS INTEGER) AS rank, keyword, CAST(reviews AS BIGINT) AS reviews
FROM r WHERE rank <= 10
"""

KEYWORD_MONTHLY_TREND_SQL = f"""
WITH {_KW_ROWS}
SELECT keyword, strftime(review_date, '%Y-%m') AS ym, CAST(count(*) AS BIGINT) AS cnt
FROM k WHERE review_date IS NOT NULL GROUP BY 1, 2
"""

NEGATIVE_KEYWORD_LIFT_SQL = f"""
WITH {_KW_ROWS},
t AS (SELECT count(*) FILTER (WHERE sentiment = 'negative') AS n_neg,
             count(*) FILTER (WHERE sentiment = 'positive') AS n_pos FROM reviews),
c AS (SELECT keyword, count(*) FILTER (WHERE sentiment = 'negative') AS neg,
             count(*) FILTER (WHERE sentiment = 'positive') AS pos FROM k GROUP BY 1)
SELECT keyword, CAST(neg AS BIGINT) AS neg, CAST(pos AS BIGINT) AS pos,
       ln((neg + 0.5) / (n_neg - neg + 0.5)) - ln((pos + 0.5) / (n_pos - pos + 0.5)) AS log_odds
FROM c, t WHERE neg + pos >= 10
"""

KEYWORD_COOCCURRENCE_SQL = f"""
WITH {_KW_ROWS}
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, CAST(count(*) AS BIGINT) AS reviews
FROM k a JOIN k b ON a.review_id = b.review_id AND a.keyword < b.keyword
GROUP BY 1, 2 HAVING count(*) >= 50
"""

HELPFUL_WEIGHTED_SENTIMENT_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS labelled,
       sum(CASE WHEN sentiment = 'negative' THEN 1 + coalesce(helpful_cnt, 0) ELSE 0 END)
         / sum(1 + coalesce(helpful_cnt, 0)) AS weighted_neg_share
FROM reviews WHERE sentiment IS NOT NULL
  AND product_id IN (SELECT product_id FROM products)
GROUP BY 1
"""

ORPHAN_REPORT_SQL = """
SELECT 'review_product' AS kind, product_id AS ref, CAST(count(*) AS BIGINT) AS rows
FROM reviews WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY 2
UNION ALL
SELECT 'keyword_review', review_id, CAST(count(*) AS BIGINT)
FROM review_keywords WHERE review_id NOT IN (SELECT review_id FROM reviews) GROUP BY 2
"""

BRAND_RATING_SUMMARY_SQL = """
SELECT p.brand, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS BIGINT) AS rated,
       avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS avg_star,
       100.0 * count(*) FILTER (WHERE star_rating IN (1, 2))
         / nullif(count(*) FILTER (WHERE star_rating BETWEEN 1 AND 5), 0) AS low_pct
FROM reviews r JOIN products p ON r.product_id = p.product_id GROUP BY 1
"""

TOP_RATED_PRODUCTS_SQL = """
WITH per AS (
  SELECT r.product_id, p.category, count(*) AS rated, avg(star_rating) AS avg_star
  FROM reviews r JOIN products p ON r.product_id = p.product_id
  WHERE star_rating BETWEEN 1 AND 5 GROUP BY 1, 2 HAVING count(*) >= 20),
rk AS (SELECT *, row_number() OVER (PARTITION BY category
                                    ORDER BY avg_star DESC, rated DESC, product_id) AS rank FROM per)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, CAST(rated AS BIGINT) AS rated, avg_star
FROM rk WHERE rank <= 5
"""

SOURCE_MIX_MONTHLY_SQL = f"""
WITH t AS (SELECT DISTINCT category FROM search_targets),
x AS (
  SELECT CASE WHEN t.category IS NOT NULL THEN r.product_id ELSE p.category END AS category,
         strftime({_UTC_DATE}, '%Y-%m') AS collected_ym, t.category IS NOT NULL AS blog,
         p.product_id IS NOT NULL AS known
  FROM reviews r LEFT JOIN t ON r.product_id = t.category
  LEFT JOIN products p ON r.product_id = p.product_id)
SELECT category, collected_ym, CAST(count(*) FILTER (WHERE blog) AS BIGINT) AS blog,
       CAST(count(*) FILTER (WHERE NOT blog) AS BIGINT) AS shop,
       count(*) FILTER (WHERE blog) / count(*) AS blog_share
FROM x WHERE blog OR known GROUP BY 1, 2
"""

_LAGS = f"""lags AS (
  SELECT p.category, datediff('day', r.review_date, {_UTC_DATE}) AS lag
  FROM reviews r JOIN products p ON r.product_id = p.product_id WHERE r.review_date IS NOT NULL)"""

COLLECTION_LAG_SQL = f"""
WITH {_LAGS},
pos AS (SELECT category, lag, row_number() OVER (PARTITION BY category ORDER BY lag) AS rn,
               count(*) OVER (PARTITION BY category) AS n FROM lags WHERE lag >= 0),
med AS (SELECT category, CAST(min(lag) AS INTEGER) AS median_lag FROM pos WHERE rn = CAST(ceil(n / 2) AS BIGINT) GROUP BY 1)
SELECT l.category, CAST(count(*) AS BIGINT) AS dated,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS future,
       CAST(min(lag) FILTER (WHERE lag >= 0) AS INTEGER) AS min_lag,
       CAST(max(lag) FILTER (WHERE lag >= 0) AS INTEGER) AS max_lag,
       avg(lag) FILTER (WHERE lag >= 0) AS mean_lag, any_value(med.median_lag) AS median_lag
FROM lags l LEFT JOIN med ON l.category IS NOT DISTINCT FROM med.category GROUP BY 1
"""

LATE_REVIEW_MONTHS_SQL = f"""
WITH x AS (
  SELECT p.category, strftime({_UTC_DATE}, '%Y-%m') AS collected_ym,
         strftime(r.review_date, '%Y-%m') AS ym,
         (year({_UTC_DATE}) * 12 + month({_UTC_DATE}))
           - (year(r.review_date) * 12 + month(r.review_date)) AS months_late
  FROM reviews r JOIN products p ON r.product_id = p.product_id WHERE r.review_date IS NOT NULL)
SELECT category, collected_ym, CAST(count(*) AS BIGINT) AS late, min(ym) AS earliest_ym
FROM x WHERE months_late >= 2 GROUP BY 1, 2
"""

PENDING_BACKLOG_SQL = f"""
WITH d AS (SELECT {_UTC_DATE} AS d, collected_at FROM reviews WHERE sentiment IS NULL)
SELECT printf('%04d-W%02d', year(d), (dayofyear(d) + 7 - isodow(d)) // 7) AS week,
       CAST(count(*) AS BIGINT) AS pending, min(collected_at) AS oldest
FROM d GROUP BY 1
"""

EXACT_DUPLICATE_TEXTS_SQL = """
WITH t AS (
  SELECT review_id, regexp_replace(regexp_replace(review_text, '^{ws}+', ''), '{ws}+$', '') AS t
  FROM reviews)
SELECT min(review_id) AS group_id, list(review_id ORDER BY review_id) AS review_ids,
       CAST(count(*) AS BIGINT) AS n
FROM t WHERE t IS NOT NULL AND t <> '' GROUP BY t HAVING count(*) >= 2
""".replace("{ws}", WHITE_SPACE_CLASS_SQL)

EMERGING_KEYWORDS_SQL = f"""
WITH {_KW_ROWS},
m AS (SELECT keyword, strftime(review_date, '%Y-%m') AS ym, count(*) AS c
      FROM k WHERE review_date IS NOT NULL GROUP BY 1, 2),
top AS (SELECT max(ym) AS mm FROM m),
f AS (SELECT keyword, min(ym) AS first_ym FROM m GROUP BY 1)
SELECT m.keyword, CAST(m.c AS BIGINT) AS reviews
FROM m JOIN f ON m.keyword = f.keyword, top
WHERE m.ym = top.mm AND f.first_ym = top.mm AND m.c >= 5
"""

_LEX_LABELS = """lex AS (SELECT DISTINCT term, polarity FROM sentiment_lexicon),
hits AS (
  SELECT r.review_id, count(*) FILTER (WHERE l.polarity = 'positive') AS p,
         count(*) FILTER (WHERE l.polarity = 'negative') AS n
  FROM reviews r JOIN lex l ON contains(coalesce(r.review_text, ''), l.term) GROUP BY 1),
labelled AS (
  SELECT r.*, CASE WHEN coalesce(h.p, 0) > coalesce(h.n, 0) THEN 'positive'
                   WHEN coalesce(h.n, 0) > coalesce(h.p, 0) THEN 'negative'
                   ELSE 'neutral' END AS new_sentiment
  FROM reviews r LEFT JOIN hits h ON r.review_id = h.review_id)"""

LABEL_DRIFT_SQL = f"""
WITH {_LEX_LABELS}
SELECT sentiment AS stored_sentiment, new_sentiment, CAST(count(*) AS BIGINT) AS cnt
FROM labelled GROUP BY 1, 2
"""

RATING_LABEL_AGREEMENT_SQL = f"""
WITH {_LEX_LABELS},
c AS (SELECT star_rating, new_sentiment AS sentiment, count(*) AS cnt
      FROM labelled WHERE star_rating BETWEEN 1 AND 5 GROUP BY 1, 2)
SELECT star_rating, sentiment, CAST(cnt AS BIGINT) AS cnt,
       CAST((2000 * cnt + sum(cnt) OVER (PARTITION BY star_rating))
            // (2 * sum(cnt) OVER (PARTITION BY star_rating)) AS DOUBLE) / 10 AS pct
FROM c
"""

ROLLING_NEGATIVE_SHARE_SQL = """
WITH w AS (
  SELECT p.category, r.review_date - CAST(isodow(r.review_date) - 1 AS INTEGER) AS week_start,
         count(*) AS labelled, count(*) FILTER (WHERE r.sentiment = 'negative') AS negative
  FROM reviews r JOIN products p ON r.product_id = p.product_id
  WHERE r.review_date IS NOT NULL AND r.sentiment IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.week_start, CAST(sum(b.labelled) AS BIGINT) AS labelled_4w,
       CAST(sum(b.negative) AS BIGINT) AS negative_4w, sum(b.negative) / sum(b.labelled) AS neg_share_4w
FROM w a JOIN w b ON a.category IS NOT DISTINCT FROM b.category
  AND b.week_start BETWEEN a.week_start - 21 AND a.week_start
GROUP BY 1, 2
"""

TEXT_ANOMALIES_SQL = """
WITH t AS (
  SELECT review_id, review_text AS s,
         regexp_replace(regexp_replace(review_text, '^{ws}+', ''), '{ws}+$', '') AS t
  FROM reviews),
r AS (
  SELECT review_id, 'null_text' AS reason FROM t WHERE s IS NULL
  UNION ALL SELECT review_id, 'blank' FROM t WHERE s IS NOT NULL AND t = ''
  UNION ALL SELECT review_id, 'too_long' FROM t WHERE length(s) > 5000
  UNION ALL SELECT review_id, 'padded' FROM t WHERE s IS NOT NULL AND s <> t
  UNION ALL SELECT review_id, 'no_hangul' FROM t
    WHERE s IS NOT NULL AND t <> '' AND NOT regexp_matches(s, '[가-힣]'))
SELECT * FROM r
""".replace("{ws}", WHITE_SPACE_CLASS_SQL)

APPROX_LAG_QUANTILES_SQL = f"""
WITH {_LAGS},
pos AS (SELECT category, lag, row_number() OVER (PARTITION BY category ORDER BY lag) AS rn,
               count(*) OVER (PARTITION BY category) AS n FROM lags WHERE lag >= 0)
SELECT category, CAST(any_value(n) AS BIGINT) AS n,
       CAST(min(lag) FILTER (WHERE rn = greatest(CAST(ceil(n * 0.5) AS BIGINT), 1)) AS INTEGER) AS p50,
       CAST(min(lag) FILTER (WHERE rn = greatest(CAST(ceil(n * 0.9) AS BIGINT), 1)) AS INTEGER) AS p90,
       CAST(min(lag) FILTER (WHERE rn = greatest(CAST(ceil(n * 0.99) AS BIGINT), 1)) AS INTEGER) AS p99
FROM pos GROUP BY 1
"""

KEYWORD_HEAVY_HITTERS_SQL = """
WITH k AS (SELECT DISTINCT kk.review_id, kk.keyword FROM review_keywords kk
           JOIN reviews r ON kk.review_id = r.review_id),
c AS (SELECT keyword, count(*) AS c FROM k GROUP BY 1),
t AS (SELECT sum(c) AS t FROM c)
SELECT keyword, CAST(c AS DOUBLE) AS approx_rows, c / t AS share FROM c, t WHERE c >= 0.01 * t
"""


def script_class(text: Column | str) -> Column:
    """'hangul', 'latin', 'mixed' or 'other' by the letters a text holds.

    Hangul means precomposed syllables (U+AC00..U+D7A3); Latin means ASCII
    letters.  Jamo, digits, symbols, emoji, blank and NULL text are 'other'.
    """
    t = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    h = t.rlike("[가-힣]")
    latin = t.rlike("[A-Za-z]")
    return (F.when(h & latin, F.lit("mixed")).when(h, F.lit("hangul"))
            .when(latin, F.lit("latin")).otherwise(F.lit("other")))


def review_script_mix(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews per category, collection month and script of their text.

    Shows how much text the Hangul tokenizer cannot see (Latin-only or
    other).  Reviews of missing products drop out; category as stored.
    """
    pre = reviews.groupBy("product_id", month_label(utc_date("collected_at")).alias("collected_ym"),
                          script_class("review_text").alias("script")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return pre.join(products.select("product_id", "category"), "product_id") \
        .groupBy("category", "collected_ym", "script").agg(F.sum("n").cast("long").alias("reviews"))


REVIEW_SCRIPT_MIX_SQL = f"""
WITH x AS (
  SELECT p.category, strftime({_UTC_DATE}, '%Y-%m') AS collected_ym,
         regexp_matches(coalesce(r.review_text, ''), '[가-힣]') AS h,
         regexp_matches(coalesce(r.review_text, ''), '[A-Za-z]') AS l
  FROM reviews r JOIN products p ON r.product_id = p.product_id)
SELECT category, collected_ym,
       CASE WHEN h AND l THEN 'mixed' WHEN h THEN 'hangul' WHEN l THEN 'latin' ELSE 'other' END AS script,
       CAST(count(*) AS BIGINT) AS reviews
FROM x GROUP BY 1, 2, 3
"""
