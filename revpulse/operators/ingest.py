"""Ingest: landed search responses to candidate and stored review rows.

A fetch is one (run_at, target_rank); it lands as pages of up to 100 items
starting at 1, 101, 201, ...  Arrival order (collected_at, target_rank,
page_start, pos) is carried as columns so first-arrival rules are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revpulse.functions.dates import month_label, utc_date
from revpulse.functions.text import (
    link_review_id,
    parse_postdate,
    strip_markup,
    trim_unicode,
)

PAGE_KEY = ["run_at", "target_rank", "page_start"]
FETCH_KEY = ["run_at", "target_rank"]
ITEM_COLS = ["title", "description", "link", "postdate", "bloggername"]
ARRIVAL = ["collected_at", "target_rank", "page_start", "pos"]
BLOG_BRAND = "블로그"  # brand of the placeholder product of a search category
PAGE_SIZE = 100
REVIEW_COLS = ["review_id", "product_id", "star_rating", "review_text",
               "sentiment", "review_date", "helpful_cnt", "collected_at"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Landed pages with repeated copies removed.

    Copies share (run_at, target_rank, page_start) and are identical, so
    within a fetch ordered by page_start a copy follows its original and is
    recognised by the previous row's page_start.  This uses the same
    per-fetch window as page capping (one shuffle by fetch, one sort) and no
    aggregate over the item arrays.
    """
    w = Window.partitionBy(*FETCH_KEY).orderBy("page_start")
    prev = F.lag("page_start").over(w)
    return pages.withColumn("_prev", prev) \
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("page_start"))).drop("_prev")


def _explode_items(pages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    exploded = pages.select(*PAGE_KEY, *extra,
                            F.posexplode("items").alias("pos", "item"))
    return exploded.select(*PAGE_KEY, "pos",
                           *[F.col("item")[c].alias(c) for c in ITEM_COLS],
                           *extra)


def search_items_scan(pages: DataFrame) -> DataFrame:
    """One row per item of each distinct landed page, with its 0-based pos.

    NULL or empty item lists give no rows.
    """
    return _explode_items(distinct_pages(pages))


def kept_pages(pages: DataFrame, max_pages: int = 2) -> DataFrame:
    """Pages a fetch keeps: consecutive non-empty pages from the first.

    Page i (0-based, in page_start order) is kept when its start is
    1 + 100*i, it has items, every earlier page was kept and i < max_pages.
    Pages starting beyond the last allowed start can never be kept, so they
    are filtered before the shuffle (and the filter reaches the scan).
    """
    last_start = 1 + PAGE_SIZE * (max_pages - 1)
    p = distinct_pages(pages.where(F.col("page_start") <= last_start))
    w = Window.partitionBy(*FETCH_KEY).orderBy("page_start")
    idx = F.row_number().over(w) - 1
    good = ((F.col("page_start") == F.lit(1) + F.lit(PAGE_SIZE) * idx)
            & F.col("items").isNotNull() & (F.size("items") > 0))
    p = p.withColumn("_good", good.cast("int"))
    run_ok = F.min("_good").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (p.withColumn("_ok", run_ok).where(F.col("_ok") == 1)
            .drop("_good", "_ok"))


def batches_from_kept(kept: DataFrame, targets: DataFrame) -> DataFrame:
    """Items of already capped pages, tagged with their target's category."""
    items = _explode_items(kept)
    return items.join(targets.select("target_rank", "category"), "target_rank") \
        .select(*PAGE_KEY, "pos", *ITEM_COLS, "category")


def target_batches(pages: DataFrame, targets: DataFrame, max_pages: int = 2) -> DataFrame:
    """Items of kept pages tagged with their target's category."""
    return batches_from_kept(kept_pages(pages, max_pages), targets)


def markup_strip(items: DataFrame) -> DataFrame:
    """Title and description of each item with tags and entities removed."""
    return items.select(*PAGE_KEY, "pos",
                        strip_markup("title").alias("title_text"),
                        strip_markup("description").alias("description_text"))


def item_text(title: Column | str = "title", description: Column | str = "description") -> Column:
    """Stripped title, a space, stripped description, trimmed; NULL as ''."""
    joined = F.concat(F.coalesce(strip_markup(title), F.lit("")), F.lit(" "),
                      F.coalesce(strip_markup(description), F.lit("")))
    return trim_unicode(joined)


def review_normalize(batches: DataFrame) -> DataFrame:
    """Candidate review rows from tagged items; items without text drop out."""
    rows = batches.select(
        link_review_id("link").alias("review_id"),
        F.col("category").alias("product_id"),
        F.lit(0).cast("int").alias("star_rating"),
        item_text().alias("review_text"),
        F.lit(None).cast("string").alias("sentiment"),
        parse_postdate("postdate").alias("review_date"),
        F.lit(0).cast("long").alias("helpful_cnt"),
        F.col("run_at").alias("collected_at"),
        "target_rank", "page_start", "pos",
    )
    return rows.where(F.col("review_text") != "")


def product_register(targets: DataFrame, products: DataFrame,
                     run_date: Column | None = None) -> DataFrame:
    """Placeholder products for target categories not yet registered.

    Returns only the new rows; existing products are never touched.
    """
    run_date = run_date if run_date is not None else F.current_date()
    cats = targets.select(F.col("category").alias("product_id")).distinct()
    new = cats.join(products.select("product_id"), "product_id", "left_anti")
    return new.select(
        "product_id",
        F.lit(BLOG_BRAND).alias("brand"),
        F.col("product_id").alias("name"),
        F.col("product_id").alias("category"),
        F.lit(0).cast("long").alias("price"),
        run_date.cast("date").alias("created_at"),
    )


def first_arrivals(candidates: DataFrame) -> DataFrame:
    """Per review_id, the candidate first in arrival order."""
    w = Window.partitionBy("review_id").orderBy(*ARRIVAL)
    return (candidates.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def unseen(candidates: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Candidates whose key is not stored yet.

    The stored side can be far larger than a run's candidates, so it is
    first reduced to the keys it shares with them (a semi join that adaptive
    execution can broadcast on the small side) and only that overlap is
    anti-joined; the big table is scanned once and never shuffled whole.
    """
    cand_keys = candidates.select(*key).distinct()
    seen = stored.select(*key).join(cand_keys, key, "left_semi")
    return candidates.join(seen, key, "left_anti")


def review_insert_new(candidates: DataFrame, stored_reviews: DataFrame,
                      keep_arrival: bool = False) -> DataFrame:
    """Rows to append: unseen review IDs, one per ID, first arrival wins."""
    new = first_arrivals(unseen(candidates, stored_reviews, ["review_id"]))
    cols = REVIEW_COLS + (["target_rank", "page_start", "pos"] if keep_arrival else [])
    return new.select(*cols)


def ingest_stats(targets: DataFrame, candidates: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Parsed and new reviews per target category, plus a total row.

    Categories without items give zeros; the total has category NULL.
    """
    parsed = candidates.groupBy(F.col("product_id").alias("category")) \
        .agg(F.count(F.lit(1)).alias("parsed"))
    new = new_rows.groupBy(F.col("product_id").alias("category")) \
        .agg(F.count(F.lit(1)).alias("new"))
    per_cat = (targets.select("category").distinct()
               .join(parsed, "category", "left").join(new, "category", "left")
               .select("category",
                       F.coalesce("parsed", F.lit(0)).cast("long").alias("parsed"),
                       F.coalesce("new", F.lit(0)).cast("long").alias("new")))
    total = per_cat.agg(F.lit(None).cast("string").alias("category"),
                        F.sum("parsed").cast("long").alias("parsed"),
                        F.sum("new").cast("long").alias("new"))
    return per_cat.unionByName(total)


def run_yield(pages: DataFrame, targets: DataFrame, stored_reviews: DataFrame,
              max_pages: int = 2) -> DataFrame:
    """Per fetch: pages kept, their items, parsed rows and would-be new rows."""
    fetches = pages.select(*FETCH_KEY).distinct()
    kept = kept_pages(pages, max_pages)
    page_counts = kept.groupBy(*FETCH_KEY).agg(
        F.count(F.lit(1)).alias("pages_kept"),
        F.sum(F.size("items")).alias("items"))
    # The same capped pages feed the candidates, so their exchange is reused.
    cands = review_normalize(batches_from_kept(kept, targets))
    parsed = cands.groupBy(F.col("collected_at").alias("run_at"), "target_rank") \
        .agg(F.count(F.lit(1)).alias("parsed"))
    new = review_insert_new(cands, stored_reviews, keep_arrival=True) \
        .groupBy(F.col("collected_at").alias("run_at"), "target_rank") \
        .agg(F.count(F.lit(1)).alias("new"))
    out = fetches.join(page_counts, FETCH_KEY, "left").join(parsed, FETCH_KEY, "left") \
        .join(new, FETCH_KEY, "left")
    return out.select(*FETCH_KEY,
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ["pages_kept", "items", "parsed", "new"]])


def landing_validation(pages: DataFrame) -> DataFrame:
    """Quarantine rows: one per (page or item, problem)."""
    p = distinct_pages(pages)
    page_reason = (F.when(F.col("items").isNull(), F.lit("failed_response"))
                   .when(F.size("items") == 0, F.lit("empty_response")))
    page_rows = p.select(*PAGE_KEY, F.lit(None).cast("int").alias("pos"),
                         page_reason.alias("reason")).where(F.col("reason").isNotNull())
    items = _explode_items(p)
    reasons = F.array(
        F.when(F.col("link").isNull() | (F.col("link") == ""), F.lit("no_link")),
        F.when(parse_postdate("postdate").isNull(), F.lit("bad_postdate")),
        F.when(item_text() == "", F.lit("no_text")),
    )
    item_rows = items.select(*PAGE_KEY, "pos",
                             F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    return page_rows.unionByName(item_rows)


def duplicate_sightings(candidates: DataFrame) -> DataFrame:
    """How often each post was seen, in how many runs, under which targets."""
    return candidates.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("collected_at").alias("runs"),
        F.sort_array(F.collect_set("target_rank")).alias("targets"),
        F.min("collected_at").alias("first_seen"),
        F.max("collected_at").alias("last_seen"),
    )


def cross_target_posts(candidates: DataFrame) -> DataFrame:
    """Posts found under two or more categories, with their first category."""
    order = F.struct(*[F.col(c) for c in ARRIVAL])
    agg = candidates.groupBy("review_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("categories"),
        F.min_by("product_id", order).alias("first_category"),
    )
    return agg.where(F.size("categories") >= 2)


def blogger_activity(items: DataFrame, targets: DataFrame) -> DataFrame:
    """Per blogger name: items, distinct non-empty links and categories."""
    tagged = items.where(F.col("bloggername").isNotNull()) \
        .join(targets.select("target_rank", "category"), "target_rank", "left")
    link = F.when(F.col("link") != "", F.col("link"))
    return tagged.groupBy("bloggername").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct(link).alias("distinct_links"),
        F.count_distinct("category").alias("categories"),
    )


def approx_distinct_bloggers(items: DataFrame, targets: DataFrame,
                             rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct bloggers per category and run month."""
    tagged = items.where(F.col("bloggername").isNotNull()) \
        .join(targets.select("target_rank", "category"), "target_rank")
    return tagged.groupBy("category", month_label(utc_date("run_at")).alias("ym")).agg(
        F.approx_count_distinct("bloggername", rsd).cast("double").alias("approx_bloggers"))


# ---- reference SQL (DuckDB) for the ingest operators above ----------------
# White space class for trimming: Unicode White_Space plus U+001C..U+001F.

WHITE_SPACE_CLASS_SQL = ("[\\t\\n\\x0b\\x0c\\r \\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
             "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")

_ITEMS_SQL = """
WITH pages AS (SELECT DISTINCT ON (run_at, target_rank, page_start) * FROM search_pages),
items AS (
  SELECT run_at, target_rank, page_start, CAST(i - 1 AS INTEGER) AS pos, items[i] AS item
  FROM pages, range(1, CAST(coalesce(len(items), 0) AS BIGINT) + 1) AS g(i))
"""

SEARCH_ITEMS_SCAN_SQL = _ITEMS_SQL + """
SELECT run_at, target_rank, page_start, pos, item.title AS title, item.description AS description,
       item.link AS link, item.postdate AS postdate, item.bloggername AS bloggername
FROM items
"""

_STRIP = ("replace(replace(replace(replace(replace(replace(regexp_replace({c}, '</?[A-Za-z][^>]*>', '', 'g'),"
          " '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&apos;', ''''), '&#39;', ''''), '&amp', '&')")


def _strip(c: str) -> str:
    # '&amp;' and a bare '&amp' both become '&': drop the semicolon first.
    return _STRIP.format(c=f"replace({c}, '&amp;', '&amp')")


MARKUP_STRIP_SQL = _ITEMS_SQL + f"""
SELECT run_at, target_rank, page_start, pos, {_strip('item.title')} AS title_text,
       {_strip('item.description')} AS description_text
FROM items
"""

TARGET_BATCHES_SQL = """
WITH pages AS (SELECT DISTINCT ON (run_at, target_rank, page_start) * FROM search_pages),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_at, target_rank ORDER BY page_start) - 1 AS i
  FROM pages),
flag AS (
  SELECT *, min(CASE WHEN page_start = 1 + 100 * i AND items IS NOT NULL AND len(items) > 0
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY run_at, target_rank ORDER BY page_start
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ok
  FROM ranked),
kept AS (SELECT * FROM flag WHERE ok = 1 AND i < 2),
items AS (
  SELECT run_at, target_rank, page_start, CAST(g.i - 1 AS INTEGER) AS pos, items[g.i] AS item
  FROM kept, range(1, CAST(len(items) AS BIGINT) + 1) AS g(i))
SELECT it.run_at, it.target_rank, it.page_start, it.pos, item.title AS title,
       item.description AS description, item.link AS link, item.postdate AS postdate,
       item.bloggername AS bloggername, t.category
FROM items it JOIN search_targets t ON it.target_rank = t.target_rank
"""

REVIEW_NORMALIZE_SQL = f"""
WITH b AS ({TARGET_BATCHES_SQL}),
n AS (
  SELECT *, regexp_replace(regexp_replace(
           coalesce({_strip('title')}, '') || ' ' || coalesce({_strip('description')}, ''),
           '^{WHITE_SPACE_CLASS_SQL}+', ''), '{WHITE_SPACE_CLASS_SQL}+$', '') AS review_text
  FROM b)
SELECT left(md5(coalesce(link, '')), 16) AS review_id, category AS product_id,
       CAST(0 AS INTEGER) AS star_rating, review_text, CAST(NULL AS VARCHAR) AS sentiment,
       CASE WHEN regexp_full_match(coalesce(postdate, ''), '[0-9]{{8}}')
            THEN CAST(try_strptime(postdate, '%Y%m%d') AS DATE) END AS review_date,
       CAST(0 AS BIGINT) AS helpful_cnt, run_at AS collected_at, target_rank, page_start, pos
FROM n WHERE review_text <> ''
"""

REVIEW_INSERT_NEW_SQL = f"""
WITH c AS ({REVIEW_NORMALIZE_SQL}),
fresh AS (SELECT * FROM c WHERE review_id NOT IN (SELECT review_id FROM reviews)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_id
                               ORDER BY collected_at, target_rank, page_start, pos) AS rn
  FROM fresh)
SELECT review_id, product_id, star_rating, review_text, sentiment, review_date, helpful_cnt,
       collected_at
FROM ranked WHERE rn = 1
"""

LANDING_VALIDATION_SQL = _ITEMS_SQL.replace(
    "SELECT run_at, target_rank, page_start, CAST(i - 1 AS INTEGER) AS pos, items[i] AS item",
    "SELECT run_at, target_rank, page_start, CAST(i - 1 AS INTEGER) AS pos, items[i] AS item,"
    " items[i].title AS title, items[i].description AS description") + f""",
t AS (
  SELECT *, regexp_replace(regexp_replace(
           coalesce({_strip('title')}, '') || ' ' || coalesce({_strip('description')}, ''),
           '^{WHITE_SPACE_CLASS_SQL}+', ''), '{WHITE_SPACE_CLASS_SQL}+$', '') AS text
  FROM items)
SELECT run_at, target_rank, page_start, CAST(NULL AS INTEGER) AS pos, 'failed_response' AS reason
FROM pages WHERE items IS NULL
UNION ALL
SELECT run_at, target_rank, page_start, NULL, 'empty_response' FROM pages WHERE len(items) = 0
UNION ALL
SELECT run_at, target_rank, page_start, pos, 'no_link' FROM t WHERE coalesce(item.link, '') = ''
UNION ALL
SELECT run_at, target_rank, page_start, pos, 'bad_postdate' FROM t
WHERE NOT regexp_full_match(coalesce(item.postdate, ''), '[0-9]{{8}}')
   OR try_strptime(item.postdate, '%Y%m%d') IS NULL
UNION ALL
SELECT run_at, target_rank, page_start, pos, 'no_text' FROM t WHERE text = ''
"""

DUPLICATE_SIGHTINGS_SQL = f"""
WITH c AS ({REVIEW_NORMALIZE_SQL})
SELECT review_id, CAST(count(*) AS BIGINT) AS sightings, CAST(count(DISTINCT collected_at) AS BIGINT) AS runs,
       list_sort(list_distinct(list(target_rank))) AS targets,
       min(collected_at) AS first_seen, max(collected_at) AS last_seen
FROM c GROUP BY 1
"""

CROSS_TARGET_POSTS_SQL = f"""
WITH c AS ({REVIEW_NORMALIZE_SQL})
SELECT review_id, list_sort(list_distinct(list(product_id))) AS categories,
       arg_min(product_id, (collected_at, target_rank, page_start, pos)) AS first_category
FROM c GROUP BY 1 HAVING count(DISTINCT product_id) >= 2
"""

BLOGGER_ACTIVITY_SQL = _ITEMS_SQL + """
SELECT item.bloggername AS bloggername, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT CASE WHEN item.link <> '' THEN item.link END) AS BIGINT) AS distinct_links,
       CAST(count(DISTINCT t.category) AS BIGINT) AS categories
FROM items LEFT JOIN search_targets t ON items.target_rank = t.target_rank
WHERE item.bloggername IS NOT NULL GROUP BY 1
"""

CRAWL_COLLECT_SQL = f"""
WITH c AS ({REVIEW_NORMALIZE_SQL}),
n AS ({REVIEW_INSERT_NEW_SQL}),
per AS (
  SELECT t.category,
         CAST((SELECT count(*) FROM c WHERE c.product_id = t.category) AS BIGINT) AS parsed,
         CAST((SELECT count(*) FROM n WHERE n.product_id = t.category) AS BIGINT) AS new
  FROM (SELECT DISTINCT category FROM search_targets) t)
SELECT * FROM per
UNION ALL SELECT NULL, CAST(sum(parsed) AS BIGINT), CAST(sum(new) AS BIGINT) FROM per
"""

LANDED_RESPONSE_STREAM_SQL = f"""
SELECT review_id, product_id, star_rating, review_text, sentiment, review_date, helpful_cnt, collected_at
FROM reviews
UNION ALL ({REVIEW_INSERT_NEW_SQL})
"""

PRODUCT_REGISTER_SQL = """
SELECT product_id, brand, name, category, price, created_at FROM products
UNION ALL
SELECT DISTINCT t.category, '블로그', t.category, t.category, CAST(0 AS BIGINT), current_date
FROM search_targets t WHERE t.category NOT IN (SELECT product_id FROM products)
"""

RUN_YIELD_SQL = f"""
WITH fetches AS (SELECT DISTINCT run_at, target_rank FROM search_pages),
pages AS (SELECT DISTINCT ON (run_at, target_rank, page_start) * FROM search_pages),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_at, target_rank ORDER BY page_start) - 1 AS i
  FROM pages),
flag AS (
  SELECT *, min(CASE WHEN page_start = 1 + 100 * i AND items IS NOT NULL AND len(items) > 0
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY run_at, target_rank ORDER BY page_start
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ok
  FROM ranked),
pk AS (SELECT run_at, target_rank, count(*) AS pages_kept, sum(len(items)) AS items
       FROM flag WHERE ok = 1 AND i < 2 GROUP BY 1, 2),
c AS ({REVIEW_NORMALIZE_SQL}),
pc AS (SELECT collected_at AS run_at, target_rank, count(*) AS parsed FROM c GROUP BY 1, 2),
fresh AS (
  SELECT *, row_number() OVER (PARTITION BY review_id
                               ORDER BY collected_at, target_rank, page_start, pos) AS rn
  FROM c WHERE review_id NOT IN (SELECT review_id FROM reviews)),
nc AS (SELECT collected_at AS run_at, target_rank, count(*) AS new FROM fresh WHERE rn = 1 GROUP BY 1, 2)
SELECT f.run_at, f.target_rank,
       CAST(coalesce(pk.pages_kept, 0) AS BIGINT) AS pages_kept,
       CAST(coalesce(pk.items, 0) AS BIGINT) AS items,
       CAST(coalesce(pc.parsed, 0) AS BIGINT) AS parsed,
       CAST(coalesce(nc.new, 0) AS BIGINT) AS new
FROM fetches f
LEFT JOIN pk ON f.run_at = pk.run_at AND f.target_rank = pk.target_rank
LEFT JOIN pc ON f.run_at = pc.run_at AND f.target_rank = pc.target_rank
LEFT JOIN nc ON f.run_at = nc.run_at AND f.target_rank = nc.target_rank
"""
