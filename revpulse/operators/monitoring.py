"""Watch the collection itself: bursts, gaps between fetches, lost posts, causes of spikes, forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revpulse.functions.dates import month_label, utc_date, week_start
from revpulse.operators import ingest
from revpulse.operators.analytics import category_sentiment_monthly
from revpulse.operators.reports import keyword_rows, term_matches

DAYS = 7


def review_bursts(reviews: DataFrame) -> DataFrame:
    """(product_id, week_start, reviews, mean_before, score) per product and week with new reviews.

    The score is how far a week lies above the mean of all weeks since the
    product's first one, in standard deviations (1 at least).  Weeks without
    reviews count as 0: they add nothing to the running sums and show only in the
    number of weeks gone by, so no calendar is built.
    """
    weeks = reviews.groupBy("product_id", week_start(utc_date("collected_at")).alias("week_start")) \
        .agg(F.count(F.lit(1)).alias("reviews"))
    own = Window.partitionBy("product_id").orderBy("week_start")
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    gone = (F.datediff("week_start", F.first("week_start").over(own)) / DAYS).cast("long")
    summed = weeks.withColumn("gone", gone) \
        .withColumn("total", F.sum("reviews").over(before)) \
        .withColumn("squares", F.sum(F.col("reviews") * F.col("reviews")).over(before))
    # Whole numbers until the last step, so equal weeks have a deviation of exactly 0.
    deviation = F.sqrt(F.col("gone") * F.col("squares") - F.col("total") * F.col("total")) / F.col("gone")
    mean = F.when(F.col("gone") > 0, F.col("total") / F.col("gone"))
    return summed.withColumn("mean_before", mean).select(
        "product_id", "week_start", "reviews", "mean_before",
        F.when(F.col("gone") > 0, (F.col("reviews") - F.col("mean_before")) / F.greatest(deviation, F.lit(1.0))).alias("score"))


def collection_gaps(pages: DataFrame, targets: DataFrame, max_pages: int = 2) -> DataFrame:
    """Whether each fetch reaches back to the posts of the target's previous fetch that had any.

    Every post knows the fetch that saw it last, so fetches are never joined with each
    other: a post is shared if that was the previous fetch.
    """
    linked = ingest.target_batches(pages, targets, max_pages).where("link <> ''")
    posts = ingest.review_normalize(linked) \
        .select(F.col("collected_at").alias("run_at"), "target_rank", F.col("product_id").alias("category"), "review_id") \
        .distinct()
    seen = Window.partitionBy("target_rank", "review_id").orderBy("run_at")
    sighted = posts.withColumn("last_at", F.lag("run_at").over(seen)) \
        .groupBy("target_rank", "category", "run_at", "last_at").agg(F.count(F.lit(1)).alias("n"))
    fetches = sighted.groupBy("target_rank", "category", "run_at").agg(
        F.sum("n").alias("posts"), F.collect_list(F.struct("last_at", "n")).alias("sightings"))
    order = Window.partitionBy("target_rank").orderBy("run_at")
    same = F.filter("sightings", lambda s: s["last_at"] == F.col("prev_run_at"))
    shared = F.coalesce(F.get(same, F.lit(0))["n"], F.lit(0))
    return fetches.withColumn("prev_run_at", F.lag("run_at").over(order)).where("prev_run_at is not null") \
        .withColumn("shared", shared) \
        .select("run_at", "target_rank", "category", "prev_run_at", "posts", "shared", (F.col("shared") == 0).alias("gap"))


def store_reconciliation(pages: DataFrame, targets: DataFrame, reviews: DataFrame, max_pages: int = 2) -> DataFrame:
    """(review_id, problem, differs): stored blog reviews that don't match the landed responses.

    Texts are compared by their SHA-256, so only digests are shuffled.
    """
    columns = ["product_id", "review_date", "review_text"]

    def narrow(rows: DataFrame, side: str) -> DataFrame:
        values = rows.withColumn("review_text", F.sha2("review_text", 256))
        return values.select("review_id", F.struct(*columns).alias(side))

    expected = narrow(ingest.first_arrivals(ingest.review_normalize(ingest.target_batches(pages, targets, max_pages))), "wanted")
    blogs = targets.select(F.col("category").alias("of_blogs")).distinct()
    both = expected.join(narrow(reviews, "held"), "review_id", "full_outer") \
        .join(blogs, F.col("held.product_id") == F.col("of_blogs"), "left")
    differs = F.filter(F.array(*[F.when(~F.col(f"wanted.{c}").eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in columns]),
                       lambda c: c.isNotNull())
    problem = F.when(F.col("held").isNull(), "missing") \
        .when(F.col("wanted").isNull(), F.when(F.col("of_blogs").isNotNull(), "unbacked")) \
        .when(F.size(differs) > 0, "changed")
    return both.withColumn("problem", problem).where("problem is not null") \
        .select("review_id", "problem", F.when(F.col("problem") == "changed", differs).alias("differs"))


def spike_attribution(keywords: DataFrame, reviews: DataFrame, products: DataFrame, terms: DataFrame,
                      ratio: float = 1.5) -> DataFrame:
    """The categories, and the products, that explain more than half of each firing term's increase.

    Members are taken by how much they rose, the fewest that suffice.  Keyword rows are
    reduced to products and months before terms and categories are looked up.
    """
    dated = reviews.where("review_date is not null") \
        .select("review_id", "product_id", month_label("review_date").alias("ym"))
    counts = keyword_rows(keywords, dated, ["product_id", "ym"]) \
        .groupBy("keyword", "product_id", "ym").agg(F.count(F.lit(1)).alias("n"))
    parts = counts.join(term_matches(keywords, terms), "keyword") \
        .groupBy("term_rank", "term", "product_id", "ym").agg(F.sum("n").alias("n"))

    newest = Window.partitionBy("term_rank").orderBy(F.desc("ym"))
    fired = parts.groupBy("term_rank", "ym").agg(F.sum("n").alias("n")) \
        .withColumn("turn", F.row_number().over(newest)).withColumn("before", F.lead("n").over(newest)) \
        .withColumn("before_ym", F.lead("ym").over(newest)) \
        .where((F.col("turn") == 1) & (F.col("n") >= ratio * F.col("before"))) \
        .select("term_rank", F.col("ym").alias("now_ym"), "before_ym", (F.col("n") - F.col("before")).alias("increase"))

    def month(name: str) -> Column:
        return F.sum(F.when(F.col("ym") == F.col(name), F.col("n")).otherwise(0))

    by_product = parts.join(fired, "term_rank").where("ym in (now_ym, before_ym)") \
        .groupBy("term", "increase", "product_id").agg(month("now_ym").alias("latest"), month("before_ym").alias("prev"))
    by_category = by_product.join(products.select("product_id", "category"), "product_id", "left") \
        .groupBy("term", "increase", "category").agg(F.sum("latest").alias("latest"), F.sum("prev").alias("prev"))
    columns = ["term", "increase", "level", "member", "latest", "prev"]
    members = by_product.select("*", F.lit("product").alias("level"), F.col("product_id").alias("member")).select(columns) \
        .unionByName(by_category.select("*", F.lit("category").alias("level"), F.col("category").alias("member")).select(columns)) \
        .withColumn("change", F.col("latest") - F.col("prev")).where("change > 0")  # the rest comes after half is reached
    risen = Window.partitionBy("term", "level").orderBy(F.desc("change"), F.asc_nulls_first("member")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return members.withColumn("taken", F.coalesce(F.sum("change").over(risen), F.lit(0))) \
        .where("2 * taken <= increase") \
        .select(F.col("term").alias("keyword"), "level", "member", "latest", "prev", "change",
                (F.col("change") / F.col("increase")).alias("share"))


def category_label_forecast(reviews: DataFrame, products: DataFrame, keep: float = 0.9) -> DataFrame:
    """Next month's negative share per category with an 80 % interval, and what would have been forecast before.

    The forecast is the share over all earlier months, each weighing ``keep``
    times as much as the one after it.  The interval is the binomial spread for as many labelled
    reviews as lately, widened or narrowed by how well such intervals fitted the
    errors of all categories in earlier months.
    """
    months = category_sentiment_monthly(reviews, products) \
        .select("category", "year_month", F.col("negative").alias("bad"),
                (F.col("positive") + F.col("negative") + F.col("neutral")).alias("n")).where("n > 0") \
        .withColumn("month", F.substring("year_month", 1, 4).cast("int") * 12 + F.substring("year_month", 6, 2).cast("int") - 1)
    last = months.agg(F.max("month").alias("month")).scalar()
    coming = months.select("category").distinct().withColumn("month", last + 1)
    rows = months.unionByName(coming, allowMissingColumns=True)

    # Weights grow with the month instead of shrinking with age, from each category's own first month.
    own = Window.partitionBy("category").orderBy("month")
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.pow(F.lit(1 / keep), F.col("month") - F.first("month").over(own))
    past = rows.withColumn("weight", weight) \
        .withColumn("bad_before", F.sum(F.col("weight") * F.col("bad")).over(before)) \
        .withColumn("n_before", F.sum(F.col("weight") * F.col("n")).over(before)) \
        .withColumn("weights", F.sum("weight").over(before)).where("n_before > 0") \
        .withColumn("forecast", F.least(F.col("bad_before") / F.col("n_before"), F.lit(1.0)))
    # One success and one failure more than seen keep the spread above 0.
    steady = (F.col("bad_before") / F.col("weights") + 1) / (F.col("n_before") / F.col("weights") + 2)
    spread = F.sqrt(steady * (1 - steady) * F.col("weights") / F.col("n_before"))
    past = past.withColumn("spread", spread)

    # One row per month: the squared errors, in spreads, of all categories up to then.
    missed = F.pow((F.col("bad") / F.col("n") - F.col("forecast")) / F.col("spread"), 2)
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    fits = past.groupBy("month").agg(F.coalesce(F.sum(missed), F.lit(0.0)).alias("missed"), F.count("n").alias("rows")) \
        .select("month", F.sqrt((F.coalesce(F.sum("missed").over(earlier), F.lit(0.0)) + 10)
                                / (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) + 10)).alias("fit"))
    reach = F.lit(1.2816) * F.col("fit") * F.col("spread")  # 80 % of a normal distribution
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12).cast("int"), (F.pmod("month", F.lit(12)) + 1).cast("int"))
    return past.join(fits, "month").select(
        "category", label.alias("year_month"), "forecast",
        F.greatest(F.col("forecast") - reach, F.lit(0.0)).alias("lower"),
        F.least(F.col("forecast") + reach, F.lit(1.0)).alias("upper"))


# ---- reference SQL (DuckDB) for the operators above -----------------------

REVIEW_BURSTS_SQL = """
WITH w AS (
  SELECT product_id, CAST(date_trunc('week', timezone('UTC', collected_at)) AS DATE) AS week_start, count(*) AS n
  FROM reviews GROUP BY 1, 2),
span AS (SELECT product_id, min(week_start) AS a, max(week_start) AS b FROM w GROUP BY 1),
calendar AS (
  SELECT product_id, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS week_start FROM span),
counts AS (
  SELECT c.product_id, c.week_start, coalesce(w.n, 0) AS n
  FROM calendar c LEFT JOIN w ON c.product_id = w.product_id AND c.week_start = w.week_start),
history AS (
  SELECT *, avg(n) OVER h AS mean_before, stddev_pop(n) OVER h AS s FROM counts
  WINDOW h AS (PARTITION BY product_id ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT product_id, week_start, CAST(n AS BIGINT) AS reviews, mean_before,
       (n - mean_before) / greatest(s, 1) AS score
FROM history WHERE n > 0
"""

COLLECTION_GAPS_SQL = f"""
WITH b AS ({ingest.TARGET_BATCHES_SQL}),
n AS ({ingest.REVIEW_NORMALIZE_SQL}),
posts AS (
  SELECT DISTINCT n.collected_at AS run_at, n.target_rank, n.review_id
  FROM n JOIN b ON n.collected_at = b.run_at AND n.target_rank = b.target_rank
               AND n.page_start = b.page_start AND n.pos = b.pos
  WHERE b.link <> ''),
fetches AS (
  SELECT run_at, target_rank, count(*) AS posts,
         lag(run_at) OVER (PARTITION BY target_rank ORDER BY run_at) AS prev_run_at
  FROM posts GROUP BY 1, 2),
pairs AS (
  SELECT f.*, (SELECT count(*) FROM posts x JOIN posts y ON x.review_id = y.review_id
               WHERE x.run_at = f.run_at AND x.target_rank = f.target_rank
                 AND y.run_at = f.prev_run_at AND y.target_rank = f.target_rank) AS shared
  FROM fetches f WHERE prev_run_at IS NOT NULL)
SELECT run_at, p.target_rank, t.category, prev_run_at, CAST(posts AS BIGINT) AS posts,
       CAST(shared AS BIGINT) AS shared, shared = 0 AS gap
FROM pairs p JOIN search_targets t ON p.target_rank = t.target_rank
"""

STORE_RECONCILIATION_SQL = f"""
WITH n AS ({ingest.REVIEW_NORMALIZE_SQL}),
e AS (
  SELECT review_id, product_id, review_date, review_text FROM n
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY collected_at, target_rank, page_start, pos) = 1),
j AS (
  SELECT coalesce(e.review_id, r.review_id) AS review_id, e.review_id IS NULL AS unexpected, r.review_id IS NULL AS lost,
         r.product_id AS held_by,
         list_filter([CASE WHEN e.product_id IS DISTINCT FROM r.product_id THEN 'product_id' END,
                      CASE WHEN e.review_date IS DISTINCT FROM r.review_date THEN 'review_date' END,
                      CASE WHEN e.review_text IS DISTINCT FROM r.review_text THEN 'review_text' END],
                     lambda c: c IS NOT NULL) AS differs
  FROM e FULL JOIN reviews r ON e.review_id = r.review_id)
SELECT review_id, 'missing' AS problem, NULL AS differs FROM j WHERE lost
UNION ALL
SELECT review_id, 'unbacked', NULL FROM j WHERE unexpected AND held_by IN (SELECT category FROM search_targets)
UNION ALL
SELECT review_id, 'changed', differs FROM j WHERE NOT lost AND NOT unexpected AND len(differs) > 0
"""

SPIKE_ATTRIBUTION_SQL = """
WITH hits AS (
  SELECT DISTINCT k.review_id, k.keyword, w.term, strftime(r.review_date, '%Y-%m') AS ym, r.product_id, p.category
  FROM review_keywords k JOIN reviews r ON k.review_id = r.review_id
  JOIN watch_terms w ON contains(translate(k.keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                 translate(w.term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
  LEFT JOIN products p ON r.product_id = p.product_id
  WHERE r.review_date IS NOT NULL),
monthly AS (SELECT term, ym, count(*) AS n FROM hits GROUP BY 1, 2),
ranked AS (
  SELECT term, ym, n, lead(n) OVER t AS before, lead(ym) OVER t AS before_ym, row_number() OVER t AS rn
  FROM monthly WINDOW t AS (PARTITION BY term ORDER BY ym DESC)),
fired AS (SELECT *, n - before AS increase FROM ranked WHERE rn = 1 AND n >= 1.5 * before),
members AS (
  SELECT h.term, f.increase, m.level, m.member, count(*) FILTER (WHERE h.ym = f.ym) AS latest,
         count(*) FILTER (WHERE h.ym = f.before_ym) AS prev
  FROM hits h JOIN fired f ON h.term = f.term AND h.ym IN (f.ym, f.before_ym),
       LATERAL (SELECT 'category' AS level, h.category AS member UNION ALL SELECT 'product', h.product_id) m
  GROUP BY 1, 2, 3, 4),
running AS (
  SELECT *, latest - prev AS change,
         coalesce(sum(latest - prev) OVER (PARTITION BY term, level ORDER BY latest - prev DESC, member NULLS FIRST
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken
  FROM members),
reached AS (
  SELECT *, max(CASE WHEN 2 * taken > increase THEN 1 ELSE 0 END)
              OVER (PARTITION BY term, level ORDER BY change DESC, member NULLS FIRST) AS done
  FROM running)
SELECT term AS keyword, level, member, CAST(latest AS BIGINT) AS latest, CAST(prev AS BIGINT) AS prev,
       CAST(change AS BIGINT) AS change, change / increase AS share
FROM reached WHERE done = 0
"""
