"""Reports over the stored tables: trends, shares, keywords, spikes, summary.

Aggregates that need product attributes first aggregate reviews per
product_id, then join the much smaller result to products.  A product that
holds a large share of all reviews is thereby reduced to a handful of rows
before any join, and the partial aggregate runs map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revpulse.functions.dates import month_label, utc_date, week_label
from revpulse.functions.numeric import format_increase, round_ratio_half_up
from revpulse.functions.text import fold_ascii_lower
from revpulse.session import tasks_for

LABELS = ("positive", "negative", "neutral")


def keyword_rows(keywords: DataFrame, reviews: DataFrame, cols: list[str] | tuple = ()) -> DataFrame:
    """Keyword rows counted once per (review_id, keyword), joined to reviews.

    Rows of missing reviews drop out.  The join shuffles keyword rows by
    review_id, and that partitioning already groups each (review_id,
    keyword) pair, so the de-duplication adds no second shuffle.  The review
    columns depend on review_id alone, so grouping by them too is the same
    de-duplication and stays a plain hash aggregate.  The number of tasks rises
    with the keyword rows, so that a task's memory doesn't.
    """
    tasks = tasks_for(keywords)
    r = reviews.select("review_id", *cols).repartition(tasks, "review_id")
    return keywords.select("review_id", "keyword").repartition(tasks, "review_id").join(r, "review_id") \
        .select("review_id", "keyword", *cols).distinct()


def attach_row(left: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row of ``left``.

    Planned as one scalar subquery (the one-row frame packed in a struct),
    so no join is involved.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*cols).alias("_row")).scalar()
    out = left.withColumn("_row", packed)
    return out.select(*left.columns, *[F.col("_row")[c].alias(c) for c in cols])


def sentiment_counts(reviews: DataFrame) -> DataFrame:
    """(sentiment, cnt) over reviews with a stored label."""
    return reviews.where(F.col("sentiment").isNotNull()) \
        .groupBy("sentiment").agg(F.count(F.lit(1)).alias("cnt"))


def _per_product(reviews: DataFrame, keys: list[Column], aggs: list[Column]) -> DataFrame:
    return reviews.groupBy("product_id", *keys).agg(*aggs)


def rating_trend(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """(category, year_month, avg_star, review_cnt) over dated reviews."""
    dated = reviews.where(F.col("review_date").isNotNull())
    pre = _per_product(dated, [month_label("review_date").alias("year_month")], [
        F.count(F.lit(1)).alias("n"),
        F.count("star_rating").alias("rated"),
        F.sum("star_rating").alias("stars"),
    ])
    return rating_trend_from_parts(pre, products)


def rating_trend_from_parts(pre: DataFrame, products: DataFrame) -> DataFrame:
    """Finish the trend from per-(product_id, year_month) partial sums."""
    per_cat = pre.join(products.select("product_id", "category"), "product_id") \
        .groupBy("category", "year_month").agg(
            F.sum("n").alias("review_cnt"), F.sum("rated").alias("rated"),
            F.sum("stars").alias("stars"))
    return per_cat.select(
        "category", "year_month",
        round_ratio_half_up(F.col("stars"), F.col("rated"), 2).alias("avg_star"),
        F.col("review_cnt").cast("long").alias("review_cnt"),
    ).orderBy(F.asc_nulls_first("category"), F.asc_nulls_first("year_month"))


def sentiment_share(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """(brand, sentiment, cnt, pct): each label's share of a brand's labels."""
    labelled = reviews.where(F.col("sentiment").isNotNull())
    pre = _per_product(labelled, [F.col("sentiment")], [F.count(F.lit(1)).alias("n")])
    per_brand = pre.join(products.select("product_id", "brand"), "product_id") \
        .groupBy("brand", "sentiment").agg(F.sum("n").alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy("brand"))
    return per_brand.select(
        "brand", "sentiment", F.col("cnt").cast("long").alias("cnt"),
        round_ratio_half_up(F.col("cnt"), total, 1, scale=100).alias("pct"),
    ).orderBy(F.asc_nulls_first("brand"), F.asc_nulls_first("sentiment"))


def top_negative_keywords(keywords: DataFrame, reviews: DataFrame, top_n: int = 20,
                          min_length: int = 2) -> DataFrame:
    """The ``top_n`` keywords of 2+ characters in most negative reviews."""
    if top_n < 0:
        raise ValueError("top_n must not be negative")
    neg = reviews.where(F.col("sentiment") == "negative")
    rows = keyword_rows(keywords, neg).where(F.length("keyword") >= min_length)
    counts = rows.groupBy("keyword").agg(F.count(F.lit(1)).alias("freq"))
    return counts.orderBy(F.desc("freq"), F.asc("keyword")).limit(top_n)


def weekly_volume(reviews: DataFrame, weeks: int | None = 8) -> DataFrame:
    """(week, collected, avg_star) by Monday-based collection week, newest first."""
    agg = reviews.groupBy(week_label(utc_date("collected_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("collected"),
        round_ratio_half_up(F.sum("star_rating"), F.count("star_rating"), 2).alias("avg_star"))
    out = agg.orderBy(F.desc("week"))
    return out.limit(weeks) if weeks is not None else out


# ---- complaint terms ------------------------------------------------------

def match_terms(rows: DataFrame, terms: DataFrame, fold_case: bool = True,
                column: str = "keyword") -> DataFrame:
    """Rows of ``rows`` paired with every term their ``column`` contains.

    With ``fold_case`` ASCII letters are lower-cased on both sides (as SQL
    LIKE compares them); otherwise matching is exact.  Each value's
    substrings up to the longest term's length are equi-joined to the terms,
    so any term list costs one (broadcastable) join, never a per-term scan
    or a nested-loop join.  Meant for rows already reduced to distinct
    values (or value and month), not raw keyword rows.  ``terms`` has
    ``term`` and any other columns to carry along.
    """
    fold = fold_ascii_lower if fold_case else (lambda c: F.col(c) if isinstance(c, str) else c)
    t = terms.withColumn("_f", fold("term")).where(F.length("term") > 0)
    max_len = t.agg(F.max(F.length("_f"))).first()[0] or 0
    k = fold(column)
    n = F.length(k)
    subs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(F.sequence(F.lit(1), F.greatest(F.least(F.lit(max_len), n - i + 1), F.lit(1))),
                              lambda ln: F.substring(k, i, ln))))
    exploded = rows.withColumn("_f", F.explode(F.array_distinct(subs)))
    return exploded.join(t, "_f").drop("_f")


def term_matches(vocab: DataFrame, terms: DataFrame) -> DataFrame:
    """(keyword, term_rank, term) for each distinct keyword and matching term."""
    return match_terms(vocab.select("keyword").distinct(), terms.select("term_rank", "term"))


def term_monthly_counts(keywords: DataFrame, reviews: DataFrame, terms: DataFrame,
                        extra_keys: list[str] | tuple = (), products: DataFrame | None = None) -> DataFrame:
    """(term_rank, term, *extra_keys, ym, cnt) keyword-row counts per month.

    Rows are first counted per (keyword, month), which collapses the table
    to its vocabulary, and only then matched to terms.
    """
    dated = reviews.where(F.col("review_date").isNotNull()) \
        .select("review_id", "product_id", month_label("review_date").alias("ym"))
    rows = keyword_rows(keywords, dated, ["product_id", "ym"])
    keys = ["keyword", "ym"]
    if extra_keys:
        pre = rows.groupBy("product_id", *keys).agg(F.count(F.lit(1)).alias("n"))
        pre = pre.join(products.select("product_id", *extra_keys), "product_id") \
            .groupBy(*extra_keys, *keys).agg(F.sum("n").alias("n"))
    else:
        pre = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return match_terms(pre, terms.select("term_rank", "term")) \
        .groupBy("term_rank", "term", *extra_keys, "ym") \
        .agg(F.sum("n").cast("long").alias("cnt"))


def issue_monthly_counts(keywords: DataFrame, reviews: DataFrame, terms: DataFrame,
                         months: int = 3) -> DataFrame:
    """Per watched term, counts in its latest ``months`` months with rows."""
    m = term_monthly_counts(keywords, reviews, terms)
    w = Window.partitionBy("term_rank").orderBy(F.desc("ym"))
    return m.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= months) \
        .select("term_rank", "term", "ym", "cnt")


def spikes_from_counts(monthly: DataFrame, ratio: float = 1.5,
                       group: list[str] | tuple = ()) -> DataFrame:
    """Terms whose latest month count is at least ``ratio`` times the previous."""
    w = Window.partitionBy(*group, "term_rank").orderBy(F.desc("ym"))
    ranked = monthly.withColumn("_rn", F.row_number().over(w)) \
        .withColumn("prev", F.lead("cnt").over(w))
    fired = ranked.where((F.col("_rn") == 1) & F.col("prev").isNotNull()
                         & (F.col("cnt") >= F.lit(ratio) * F.col("prev")))
    return fired.select(*group, F.col("term").alias("keyword"),
                        F.col("cnt").alias("latest"), F.col("prev"),
                        format_increase(F.col("cnt"), F.col("prev")).alias("increase"),
                        "term_rank")


def issue_spikes(keywords: DataFrame, reviews: DataFrame, terms: DataFrame,
                 ratio: float = 1.5) -> DataFrame:
    """(keyword, latest, prev, increase) per firing term, in watchlist order."""
    fired = spikes_from_counts(term_monthly_counts(keywords, reviews, terms), ratio)
    return fired.orderBy("term_rank").select("keyword", "latest", "prev", "increase")


def issue_spikes_by_category(keywords: DataFrame, reviews: DataFrame, products: DataFrame,
                             terms: DataFrame, ratio: float = 1.5) -> DataFrame:
    """The spike rule applied within each product category."""
    m = term_monthly_counts(keywords, reviews, terms, ["category"], products)
    return spikes_from_counts(m, ratio, ["category"]) \
        .select("category", "keyword", "latest", "prev", "increase")


def issue_spike_backtest(keywords: DataFrame, reviews: DataFrame, terms: DataFrame,
                         ratio: float = 1.5) -> DataFrame:
    """Every (term, month) at which the spike rule would have fired."""
    m = term_monthly_counts(keywords, reviews, terms)
    w = Window.partitionBy("term_rank").orderBy("ym")
    s = m.withColumn("prev", F.lag("cnt").over(w))
    fired = s.where(F.col("prev").isNotNull() & (F.col("cnt") >= F.lit(ratio) * F.col("prev")))
    return fired.select("term_rank", "term", "ym", F.col("cnt").alias("latest"), "prev",
                        format_increase(F.col("cnt"), F.col("prev")).alias("increase"))


# ---- summary and digest ---------------------------------------------------

def run_summary(reviews: DataFrame, keywords: DataFrame, as_of=None, top_k: int = 3) -> DataFrame:
    """(total, today_new, positive, negative, neutral, top_neg) in one row.

    Reviews are scanned once: counted per UTC collection day first, and the
    day counts (one row per day) give both totals and the as-of day.  The
    default as-of day is the latest collection day.
    """
    daily = reviews.groupBy(utc_date("collected_at").alias("d")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("sentiment") == lab).alias(lab) for lab in LABELS])
    if as_of is None:
        today = F.max_by("n", "d")
    else:
        today = F.sum(F.when(F.col("d") == F.lit(as_of).cast("date"), F.col("n")))
    counts = daily.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(today, F.lit(0)).cast("long").alias("today_new"),
        *[F.coalesce(F.sum(lab), F.lit(0)).cast("long").alias(lab) for lab in LABELS])
    neg = reviews.where(F.col("sentiment") == "negative")
    top = keyword_rows(keywords, neg).groupBy("keyword").agg(F.count(F.lit(1)).alias("c")) \
        .orderBy(F.desc("c"), F.asc("keyword")).limit(top_k)
    top_row = top.agg(F.sort_array(F.collect_list(F.struct((-F.col("c")).alias("o"), "keyword")))
                      .alias("_t")).select(F.transform("_t", lambda s: s["keyword"]).alias("top_neg"))
    return attach_row(counts, top_row)


DIGEST_TITLE = "*주간 리뷰 수집 완료*"  # "weekly review collection done"


def digest_message(summary: DataFrame) -> DataFrame:
    """Add the five-line digest ``text`` and its ``{"text": ...}`` payload.

    Lines: title; new today; running total; label counts (positive 긍정,
    negative 부정, neutral 중립); top negative keywords in backticks.  Only the
    two totals get thousands separators.
    """
    text = F.concat_ws(
        "\n",
        F.lit(DIGEST_TITLE),
        F.format_string("• 이번 주 신규: *%s건*", F.format_number("today_new", 0)),
        F.format_string("• 누적 전체:    *%s건*", F.format_number("total", 0)),
        F.format_string("• 감성 비율: 긍정 %d / 부정 %d / 중립 %d",
                        "positive", "negative", "neutral"),
        F.concat(F.lit("• 부정 상위 키워드: "),
                 F.array_join(F.transform("top_neg", lambda word: F.concat(F.lit("`"), word, F.lit("`"))), ", ")),
    )
    out = summary.withColumn("text", text)
    return out.withColumn("payload", F.to_json(F.struct("text")))


# ---- dashboard fact tables ------------------------------------------------

def review_facts(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews with product attributes; orphan reviews drop out."""
    p = products.select("product_id", "brand", F.col("name").alias("product_name"),
                        "category", "price")
    return reviews.select("review_id", "product_id", "star_rating", "sentiment",
                          "review_date", "helpful_cnt").join(p, "product_id") \
        .select("review_id", "star_rating", "sentiment", "review_date", "helpful_cnt",
                "brand", "product_name", "category", "price")


def keyword_facts(keywords: DataFrame, reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Keyword rows with the review's label and date and product attributes.

    Repeats drop out in the partitions that the join needs anyway: one shuffle of the keyword table,
    to as many tasks as keep each one's memory bounded.  Products join the reviews, which are fewer.
    """
    tasks = tasks_for(keywords)
    kw = keywords.select("review_id", "keyword", "frequency").repartition(tasks, "review_id").dropDuplicates()
    r = reviews.select("review_id", "product_id", "sentiment", "review_date") \
        .join(products.select("product_id", "brand", "category"), "product_id")
    return kw.join(r.repartition(tasks, "review_id"), "review_id") \
        .select("keyword", "frequency", "sentiment", "review_date", "brand", "category")


# ---- reference SQL (DuckDB) for the reports above -------------------------
# Tables are views under their own names.  Rounding half away from zero is
# done in integers; timestamps are converted to UTC dates explicitly.

SENTIMENT_COUNTS_SQL = """
SELECT sentiment, CAST(count(*) AS BIGINT) AS cnt
FROM reviews WHERE sentiment IS NOT NULL GROUP BY sentiment
"""

RATING_TREND_SQL = """
SELECT p.category, strftime(r.review_date, '%Y-%m') AS year_month,
       CASE WHEN count(r.star_rating) > 0 THEN
         CAST((200 * sum(r.star_rating) + count(r.star_rating)) // (2 * count(r.star_rating)) AS DOUBLE) / 100
       END AS avg_star,
       CAST(count(*) AS BIGINT) AS review_cnt
FROM reviews r JOIN products p ON r.product_id = p.product_id
WHERE r.review_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

SENTIMENT_SHARE_SQL = """
WITH c AS (
  SELECT p.brand, r.sentiment, count(*) AS cnt
  FROM reviews r JOIN products p ON r.product_id = p.product_id
  WHERE r.sentiment IS NOT NULL GROUP BY 1, 2)
SELECT brand, sentiment, CAST(cnt AS BIGINT) AS cnt,
       CAST((2000 * cnt + sum(cnt) OVER (PARTITION BY brand))
            // (2 * sum(cnt) OVER (PARTITION BY brand)) AS DOUBLE) / 10 AS pct
FROM c ORDER BY brand NULLS FIRST, sentiment NULLS FIRST
"""

TOP_NEGATIVE_KEYWORDS_SQL = """
WITH k AS (SELECT DISTINCT review_id, keyword FROM review_keywords)
SELECT k.keyword, CAST(count(*) AS BIGINT) AS freq
FROM k JOIN reviews r ON k.review_id = r.review_id
WHERE r.sentiment = 'negative' AND length(k.keyword) >= 2
GROUP BY 1 ORDER BY freq DESC, keyword LIMIT 20
"""

WEEKLY_VOLUME_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', collected_at) AS DATE) AS d, star_rating FROM reviews)
SELECT printf('%04d-W%02d', year(d), (dayofyear(d) + 6 - isodow(d) + 1) // 7) AS week,
       CAST(count(*) AS BIGINT) AS collected,
       CASE WHEN count(star_rating) > 0 THEN
         CAST((200 * sum(star_rating) + count(star_rating)) // (2 * count(star_rating)) AS DOUBLE) / 100
       END AS avg_star
FROM d GROUP BY 1 ORDER BY 1 DESC LIMIT 8
"""

_TERM_MONTHS_SQL = """
WITH k AS (SELECT DISTINCT review_id, keyword FROM review_keywords),
rows AS (
  SELECT k.keyword, strftime(r.review_date, '%Y-%m') AS ym
  FROM k JOIN reviews r ON k.review_id = r.review_id WHERE r.review_date IS NOT NULL),
m AS (
  SELECT w.term_rank, w.term, rows.ym, CAST(count(*) AS BIGINT) AS cnt
  FROM rows JOIN watch_terms w
    ON length(w.term) > 0 AND contains(
       translate(rows.keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
       translate(w.term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY term_rank ORDER BY ym DESC) AS rn,
         lead(cnt) OVER (PARTITION BY term_rank ORDER BY ym DESC) AS prev
  FROM m)
"""

ISSUE_MONTHLY_COUNTS_SQL = _TERM_MONTHS_SQL + """
SELECT term_rank, term, ym, cnt FROM ranked WHERE rn <= 3
"""

ISSUE_SPIKE_CHECK_SQL = _TERM_MONTHS_SQL + """
SELECT term AS keyword, cnt AS latest, prev,
       '+' || CAST(CAST(round_even((cnt / prev - 1) * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS increase
FROM ranked WHERE rn = 1 AND prev IS NOT NULL AND cnt >= 1.5 * prev
"""

RUN_SUMMARY_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', collected_at) AS DATE) AS d, sentiment FROM reviews),
k AS (SELECT DISTINCT review_id, keyword FROM review_keywords),
top AS (
  SELECT k.keyword, count(*) AS c FROM k JOIN reviews r ON k.review_id = r.review_id
  WHERE r.sentiment = 'negative' GROUP BY 1 ORDER BY c DESC, keyword LIMIT 3)
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE d = (SELECT max(d) FROM d)) AS BIGINT) AS today_new,
       CAST(count(*) FILTER (WHERE sentiment = 'positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE sentiment = 'neutral') AS BIGINT) AS neutral,
       coalesce((SELECT list(keyword ORDER BY c DESC, keyword) FROM top), []) AS top_neg
FROM d
"""

REVIEW_FACTS_SQL = """
SELECT r.review_id, r.star_rating, r.sentiment, r.review_date, r.helpful_cnt,
       p.brand, p.name AS product_name, p.category, p.price
FROM reviews r JOIN products p ON r.product_id = p.product_id
"""

KEYWORD_FACTS_SQL = """
WITH k AS (SELECT DISTINCT review_id, keyword, frequency FROM review_keywords)
SELECT k.keyword, k.frequency, r.sentiment, r.review_date, p.brand, p.category
FROM k JOIN reviews r ON k.review_id = r.review_id JOIN products p ON r.product_id = p.product_id
"""

_CAT_TERM_MONTHS_SQL = _TERM_MONTHS_SQL.replace(
    "rows AS (\n  SELECT k.keyword, strftime(r.review_date, '%Y-%m') AS ym\n"
    "  FROM k JOIN reviews r ON k.review_id = r.review_id WHERE r.review_date IS NOT NULL),",
    "rows AS (\n  SELECT k.keyword, strftime(r.review_date, '%Y-%m') AS ym, p.category\n"
    "  FROM k JOIN reviews r ON k.review_id = r.review_id JOIN products p ON r.product_id = p.product_id\n"
    "  WHERE r.review_date IS NOT NULL),").replace(
    "SELECT w.term_rank, w.term, rows.ym, CAST(count(*) AS BIGINT) AS cnt",
    "SELECT rows.category, w.term_rank, w.term, rows.ym, CAST(count(*) AS BIGINT) AS cnt").replace(
    "GROUP BY 1, 2, 3),", "GROUP BY 1, 2, 3, 4),").replace(
    "PARTITION BY term_rank ORDER BY ym DESC) AS rn", "PARTITION BY category, term_rank ORDER BY ym DESC) AS rn").replace(
    "PARTITION BY term_rank ORDER BY ym DESC) AS prev", "PARTITION BY category, term_rank ORDER BY ym DESC) AS prev")

ISSUE_SPIKES_BY_CATEGORY_SQL = _CAT_TERM_MONTHS_SQL + """
SELECT category, term AS keyword, cnt AS latest, prev,
       '+' || CAST(CAST(round_even((cnt / prev - 1) * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS increase
FROM ranked WHERE rn = 1 AND prev IS NOT NULL AND cnt >= 1.5 * prev
"""

ISSUE_SPIKE_BACKTEST_SQL = _TERM_MONTHS_SQL + """,
seq AS (SELECT *, lag(cnt) OVER (PARTITION BY term_rank ORDER BY ym) AS p FROM m)
SELECT term_rank, term, ym, cnt AS latest, p AS prev,
       '+' || CAST(CAST(round_even((cnt / p - 1) * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS increase
FROM seq WHERE p IS NOT NULL AND cnt >= 1.5 * p
"""

WEEKLY_DIGEST_SQL = """
WITH s AS (""" + RUN_SUMMARY_SQL + """),
t AS (
  SELECT *, '*주간 리뷰 수집 완료*' || chr(10)
       || '• 이번 주 신규: *' || format('{:,}', today_new) || '건*' || chr(10)
       || '• 누적 전체:    *' || format('{:,}', total) || '건*' || chr(10)
       || '• 감성 비율: 긍정 ' || positive || ' / 부정 ' || negative || ' / 중립 ' || neutral || chr(10)
       || '• 부정 상위 키워드: ' || array_to_string(list_transform(top_neg, lambda k: '`' || k || '`'), ', ') AS text
  FROM s)
SELECT *, to_json(struct_pack(text := text)) AS payload FROM t
"""

ALL_WEEKS_VOLUME_SQL = WEEKLY_VOLUME_SQL.replace("ORDER BY 1 DESC LIMIT 8", "")

SCHEMA_INIT_SQL = """
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL SELECT 'reviews', CAST(count(*) AS BIGINT) FROM reviews
UNION ALL SELECT 'review_keywords', CAST(count(*) AS BIGINT) FROM review_keywords
"""

CSV_EXPORT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows FROM (" + REVIEW_FACTS_SQL + ")"

DASHBOARD_EXPORT_SQL = (
    "SELECT 'review_facts.csv' AS file, CAST(count(*) AS BIGINT) AS rows FROM (" + REVIEW_FACTS_SQL + ")"
    " UNION ALL SELECT 'keyword_facts.csv', CAST(count(*) AS BIGINT) FROM (" + KEYWORD_FACTS_SQL + ")")


def brand_term_exposure(keywords: DataFrame, reviews: DataFrame, products: DataFrame,
                        terms: DataFrame) -> DataFrame:
    """Per brand and review month, negative reviews holding each watched term.

    (brand, ym, term_rank, term, reviews, negative, share): ``reviews`` counts
    the brand's dated negative reviews that month holding a keyword that
    contains the term (ASCII case folded), ``negative`` all its dated
    negative reviews that month, ``share`` their ratio.  Terms are matched on
    the keyword vocabulary, and counts are taken per product before the
    product join, so a dominant product never concentrates in one task.
    """
    neg = reviews.where((F.col("sentiment") == "negative") & F.col("review_date").isNotNull()) \
        .select("review_id", "product_id", month_label("review_date").alias("ym"))
    brands = products.select("product_id", "brand")
    totals = neg.groupBy("product_id", "ym").agg(F.count(F.lit(1)).alias("n")) \
        .join(brands, "product_id").groupBy("brand", "ym").agg(F.sum("n").cast("long").alias("negative"))
    vocab = match_terms(keywords.select("keyword").distinct(), terms.select("term_rank", "term"))
    held = keywords.select("review_id", "keyword").join(vocab, "keyword") \
        .join(neg, "review_id").select("review_id", "product_id", "ym", "term_rank", "term").distinct()
    per = held.groupBy("product_id", "ym", "term_rank", "term").agg(F.count(F.lit(1)).alias("n")) \
        .join(brands, "product_id").groupBy("brand", "ym", "term_rank", "term") \
        .agg(F.sum("n").cast("long").alias("reviews"))
    t = totals.select(F.col("brand").alias("_b"), F.col("ym").alias("_ym"), "negative")
    out = per.join(t, per["brand"].eqNullSafe(t["_b"]) & (per["ym"] == t["_ym"]))
    return out.select("brand", "ym", "term_rank", "term", "reviews", "negative",
                      (F.col("reviews") / F.col("negative")).alias("share"))


BRAND_TERM_EXPOSURE_SQL = """
WITH neg AS (
  SELECT r.review_id, p.brand, strftime(r.review_date, '%Y-%m') AS ym
  FROM reviews r JOIN products p ON r.product_id = p.product_id
  WHERE r.sentiment = 'negative' AND r.review_date IS NOT NULL),
totals AS (SELECT brand, ym, count(*) AS negative FROM neg GROUP BY 1, 2),
held AS (
  SELECT DISTINCT neg.review_id, neg.brand, neg.ym, w.term_rank, w.term
  FROM review_keywords k JOIN neg ON k.review_id = neg.review_id
  JOIN watch_terms w ON length(w.term) > 0 AND contains(
       translate(k.keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
       translate(w.term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))
SELECT h.brand, h.ym, h.term_rank, h.term, CAST(count(*) AS BIGINT) AS reviews,
       CAST(any_value(t.negative) AS BIGINT) AS negative, count(*) / any_value(t.negative) AS share
FROM held h JOIN totals t ON h.brand IS NOT DISTINCT FROM t.brand AND h.ym = t.ym
GROUP BY 1, 2, 3, 4
"""
