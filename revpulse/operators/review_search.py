"""Ranked search in review texts for a list of phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revpulse.functions.text import UNICODE_SPACES, fold_ascii_lower
from revpulse.functions.word_lists import WordList, settled

SATURATION, LENGTH_SHARE = 1.2, 0.75  # the usual BM25 parameters k1 and b


def category_phrases(targets: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """(phrase): every search category followed by every watched term."""
    terms = watch_terms.agg(F.collect_set("term").alias("terms")).scalar()
    return targets.where("category is not null").select("category", F.explode(terms).alias("term")) \
        .select(F.concat_ws(" ", "category", "term").alias("phrase")).distinct()


def review_search(reviews: DataFrame, phrases: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` reviews for each phrase by BM25, among those that contain all of its words.

    Words are looked for as substrings, whatever the case of ASCII letters.
    Phrases without words find nothing.  A review meets a phrase only through the
    phrase's rarest word, and each task keeps its own best before the shuffle.
    """
    words = F.array_distinct(F.filter(F.split(fold_ascii_lower("phrase"), UNICODE_SPACES), lambda word: word != ""))
    wanted = phrases.select("phrase").distinct().withColumn("words", words)
    listed = wanted.select(F.explode("words").alias("word")).distinct()
    texts = reviews.select("review_id", fold_ascii_lower(F.coalesce("review_text", F.lit(""))).alias("text"))
    found = WordList(listed, "word").with_contained(settled(texts), F.col("text"), "found")

    size = texts.agg(F.count(F.lit(1)).alias("reviews"), F.avg(F.length("text")).alias("mean"))
    known = found.select(F.explode("found.word").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log1p((F.col("reviews") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighed = wanted.select("phrase", F.size("words").alias("size"), F.explode("words").alias("word")).join(known, "word") \
        .withColumn("reviews", size.select("reviews").scalar()) \
        .groupBy("phrase", "size").agg(F.sort_array(F.collect_list(F.struct("n", "word", rarity.alias("rarity")))).alias("terms")) \
        .where(F.size("terms") == F.col("size")).select("phrase", "terms", F.get("terms", F.lit(0))["word"].alias("rarest"))

    # How often each word occurs, once per review: what is missing when it is taken out.
    times = lambda word: (F.length("text") - F.length(F.replace("text", word, F.lit("")))) / F.length(word)
    counted = found.where(F.size("found") > 0).select(
        "review_id", F.length("text").alias("length"), F.map_from_entries(F.transform(
            "found", lambda row: F.struct(row["word"], times(row["word"])))).alias("times"))
    pairs = counted.select("*", F.explode(F.map_keys("times")).alias("rarest")).join(weighed, "rarest") \
        .where(F.forall("terms", lambda term: F.map_contains_key("times", term["word"]))) \
        .withColumn("mean", size.select("mean").scalar())
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean"))
    part = lambda term: term["rarity"] * F.col("times")[term["word"]] * (SATURATION + 1) / (F.col("times")[term["word"]] + damping)
    scored = pairs.select("phrase", "review_id", F.aggregate("terms", F.lit(0.0), lambda total, t: total + part(t)).alias("score"))
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "review_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top) \
        .select("phrase", "rank", "review_id", "score")


REVIEW_SEARCH_SQL = """
WITH phrases AS (SELECT DISTINCT category || ' ' || term AS phrase FROM search_targets, watch_terms),
words AS (
  SELECT DISTINCT phrase, unnest(regexp_split_to_array(
    translate(phrase, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\\s+')) AS word FROM phrases),
texts AS (
  SELECT review_id, translate(coalesce(review_text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS txt
  FROM reviews),
size AS (SELECT count(*) AS total, avg(length(txt)) AS mean FROM texts),
hits AS (
  SELECT word, review_id, length(txt) AS len, (length(txt) - length(replace(txt, word, ''))) / length(word) AS f
  FROM (SELECT DISTINCT word FROM words WHERE word <> '') JOIN texts ON contains(txt, word)),
known AS (SELECT word, count(*) AS n FROM hits GROUP BY 1),
scored AS (
  SELECT phrase, review_id, sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * f * 2.2
                                / (f + 1.2 * (0.25 + 0.75 * len / mean)) ORDER BY n, word) AS score
  FROM words JOIN hits USING (word) JOIN known USING (word), size
  GROUP BY phrase, review_id
  HAVING count(*) = (SELECT count(*) FROM words w WHERE w.phrase = words.phrase AND w.word <> '')),
ranked AS (
  SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY round(score, 10) DESC, review_id) AS INTEGER) AS rank,
         review_id, score FROM scored)
SELECT * FROM ranked WHERE rank <= 10
"""
