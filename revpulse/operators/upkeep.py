"""Repairs to stored tables: missing values, spellings, and what changed between two states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revpulse.functions.text import fold_ascii_lower, link_review_id, parse_postdate, trim_unicode
from revpulse.operators.ingest import item_text, search_items_scan

# ---- missing dates and texts ----------------------------------------------

def no_text() -> Column:
    return F.coalesce(trim_unicode("review_text"), F.lit("")) == ""


def incomplete() -> Column:
    """Whether a review lacks its date or its text."""
    return F.col("review_date").isNull() | no_text()


def sighted_values(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """(review_id, seen_date, seen_text): the first valid date and text among all sightings of the wanted posts."""
    sightings = search_items_scan(pages).where("link <> ''").withColumn("review_id", link_review_id("link")) \
        .join(wanted.select("review_id").distinct(), "review_id", "left_semi")
    order = ["run_at", "target_rank", "page_start", "pos"]

    def first(value: Column, valid: Column) -> Column:
        return F.min(F.when(valid, F.struct(*order, value.alias("value"))))["value"]

    date, text = parse_postdate("postdate"), item_text()
    return sightings.groupBy("review_id").agg(first(date, date.isNotNull()).alias("seen_date"),
                                              first(text, text != "").alias("seen_text"))


def fill_reviews(reviews: DataFrame, seen: DataFrame) -> DataFrame:
    """All reviews with missing dates and texts filled; ``changed`` marks those with a new value.

    A review with a new text loses its label, so that the next enrichment labels it.
    """
    date = F.col("review_date").isNull() & F.col("seen_date").isNotNull()
    text = no_text() & F.col("seen_text").isNotNull()
    new = {"review_date": F.coalesce("review_date", "seen_date"),
           "review_text": F.when(text, F.col("seen_text")).otherwise(F.col("review_text")),
           "sentiment": F.when(~text, F.col("sentiment"))}
    return reviews.join(seen, "review_id", "left").select(
        *[new.get(c, F.col(c)).alias(c) for c in reviews.columns], (date | text).alias("changed"))


# ---- spellings of brands and categories -----------------------------------

def spellings(products: DataFrame, column: str) -> DataFrame:
    """(folded, spelling): for values equal but for ASCII case and outer white space, the most frequent spelling."""
    trimmed = products.select(trim_unicode(column).alias("spelling")).where("spelling <> ''")
    return trimmed.groupBy("spelling").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy(fold_ascii_lower("spelling").alias("folded")) \
        .agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("spelling"))


def clean_products(products: DataFrame) -> DataFrame:
    """Products with one spelling for each brand and category; missing brands are taken from the start of the name."""
    brands = spellings(products, "brand")
    out = products
    for column, known in (("brand", brands), ("category", spellings(products, "category"))):
        out = out.withColumn("folded", fold_ascii_lower(trim_unicode(column))).join(known, "folded", "left") \
            .withColumn(column, F.col("spelling")).drop("folded", "spelling")
    # What stands before any space of a name may be a brand; the longest one found is.
    parts = F.split("folded_name", " ")
    starts = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), " "))
    named = out.where("brand is null").select("name").distinct().withColumn("folded_name", fold_ascii_lower("name")) \
        .where("contains(folded_name, ' ')").select("name", F.explode(starts).alias("folded")).join(brands, "folded") \
        .groupBy("name").agg(F.max_by("spelling", F.length("folded")).alias("named"))
    return out.join(named, "name", "left").withColumn("brand", F.coalesce("brand", "named")).select(products.columns)


def replaced_spellings(products: DataFrame) -> DataFrame:
    """(field, spelling, replacement, products): each stored brand or category that cleaning writes otherwise."""
    def of(column: str) -> DataFrame:
        counts = products.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("old")) \
            .agg(F.count(F.lit(1)).alias("products")).withColumn("folded", fold_ascii_lower(trim_unicode("old")))
        return counts.join(spellings(products, column), "folded", "left").where("not old <=> spelling") \
            .select(F.lit(column).alias("field"), F.col("old").alias("spelling"), F.col("spelling").alias("replacement"), "products")

    return of("brand").unionByName(of("category"))


# ---- changes between two states -------------------------------------------

def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key, change, other columns of ``after``): rows inserted, deleted (all else null) or updated."""
    columns = [c for c in after.columns if c != key]
    old, new = (df.select(key, F.struct(*columns).alias(name)) for df, name in ((before, "old"), (after, "new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return old.join(new, key, "full").where("not old <=> new").select(key, change.alias("change"), "new.*")


REVIEW_BACKFILL_SQL = """
WITH pages AS (SELECT DISTINCT ON (run_at, target_rank, page_start) * FROM search_pages),
items AS (
  SELECT run_at, target_rank, page_start, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS item FROM pages),
stripped AS (
  SELECT * EXCLUDE item, item.link AS link, item.postdate AS postdate, list_transform([item.title, item.description], lambda x:
    regexp_replace(replace(replace(replace(replace(replace(regexp_replace(coalesce(x, ''), '</?[A-Za-z][^>]*>', '', 'g'),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#39;', ''''), '&amp;?', '&', 'g')) AS parts FROM items),
seen AS (
  SELECT substr(md5(link), 1, 16) AS review_id, run_at, target_rank, page_start, pos,
         CASE WHEN regexp_full_match(postdate, '[0-9]{8}') THEN CAST(try_strptime(postdate, '%Y%m%d') AS DATE) END AS d,
         nullif(regexp_replace(parts[1] || ' ' || parts[2],
           '^[\\s\\v\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+|[\\s\\v\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+$', '', 'g'), '') AS txt
  FROM stripped WHERE link <> ''),
best AS (
  SELECT review_id, first(d ORDER BY run_at, target_rank, page_start, pos) FILTER (WHERE d IS NOT NULL) AS d,
         first(txt ORDER BY run_at, target_rank, page_start, pos) FILTER (WHERE txt IS NOT NULL) AS txt
  FROM seen GROUP BY 1),
filled AS (
  SELECT r.*, f.d, f.txt, r.review_date IS NULL AND f.d IS NOT NULL AS new_date,
         regexp_full_match(coalesce(r.review_text, ''), '[\\s\\v\\p{Z}\\x{85}\\x{1c}-\\x{1f}]*') AND f.txt IS NOT NULL AS new_text
  FROM reviews r JOIN best f USING (review_id))
SELECT review_id, product_id, star_rating, CASE WHEN new_text THEN txt ELSE review_text END AS review_text,
       CASE WHEN NOT new_text THEN sentiment END AS sentiment, coalesce(review_date, d) AS review_date, helpful_cnt, collected_at
FROM filled WHERE new_date OR new_text
"""
