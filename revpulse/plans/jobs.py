"""Jobs that change the stored tables, built on :class:`TableStore`.

Every job reads one snapshot of the store, so re-evaluating any of its
DataFrames gives the same rows even after the job has committed, and then
publishes all of its writes in one commit.  Rerunning a job on the same
input adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revpulse import schemas
from revpulse.functions.numeric import round_ratio_half_up
from revpulse.operators import ingest, reports, text, upkeep
from revpulse.session import checkpoint_dir, ensure_checkpointing, tasks_for
from revpulse.sources.csv import write_csv
from revpulse.sources.store import TableStore
from revpulse.sources.tables import read_tables

REVIEWS_PER_TASK = 30_000  # whose keyword rows are sorted at once


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/revpulse/{label}-{uuid.uuid4().hex[:12]}"


def run_folder(out_dir: str, label: str) -> str:
    """A new subfolder of ``out_dir`` for one run's outputs, named by UTC time so that names sort by run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{out_dir.rstrip('/')}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def store_from_folder(spark: SparkSession, folder: str, root: str | None = None) -> TableStore:
    """A new store whose first snapshot is the folder's stored tables.

    The folder's Parquet files are referenced, never copied or changed;
    later commits write only new segments under the store's own root.  A table
    that the folder lacks is absent from the store and reads as empty.
    """
    store = TableStore(spark, root or new_workspace(spark, "store"))
    t = read_tables(spark, folder)
    store.commit(attach={name: t.path(name) for name in schemas.STORED if store.path_exists(t.path(name))})
    return store


def _scalar_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---- schema ---------------------------------------------------------------

def schema_init(store: TableStore) -> DataFrame:
    """Create absent stored tables empty; report each table's row count."""
    store.ensure_tables()
    snap = store.snapshot()
    frames = [store.read(n, snap).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in schemas.STORED]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- ingest ---------------------------------------------------------------

def product_register(store: TableStore, targets: DataFrame, run_date=None) -> DataFrame:
    """Append a placeholder product for every category without one; return the products."""
    run_col = F.lit(run_date).cast("date") if run_date is not None else None
    store.commit(append={"products": ingest.product_register(targets, store.read("products"), run_col)})
    return store.read("products")


def landing_validation(store: TableStore, pages: DataFrame) -> DataFrame:
    """Replace the stored quarantine table by the problems of ``pages``."""
    store.commit(replace={"landing_quarantine": ingest.landing_validation(pages)})
    return store.read("landing_quarantine")


def issue_spike_check(store: TableStore, watch_terms: DataFrame) -> DataFrame:
    """Replace the stored spike table by the spikes of the stored keyword rows."""
    snap = store.snapshot()
    store.commit(replace={"issue_spikes": reports.issue_spikes(
        store.read("review_keywords", snap), store.read("reviews", snap), watch_terms)})
    return store.read("issue_spikes")


@dataclass
class CollectResult:
    stats: DataFrame
    new_reviews: DataFrame
    new_products: DataFrame


def crawl_collect(store: TableStore, pages: DataFrame, targets: DataFrame,
                  run_date=None, max_pages: int = 2) -> CollectResult:
    """Register categories, store unseen reviews and count per category.

    Candidates and new rows are checkpointed before the append, so the stats
    and the write use the same rows and the anti-join is not recomputed.
    """
    ensure_checkpointing(store.spark)
    snap = store.snapshot()
    products = store.read("products", snap)
    stored = store.read("reviews", snap)
    run_col = F.lit(run_date).cast("date") if run_date is not None else None
    # Derived from a fixed snapshot, so re-evaluating it gives the same rows.
    new_products = ingest.product_register(targets, products, run_col)
    cands = ingest.review_normalize(ingest.target_batches(pages, targets, max_pages)) \
        .checkpoint()
    new_rows = ingest.review_insert_new(cands, stored).checkpoint()
    store.commit(append={"products": new_products, "reviews": new_rows})
    stats = ingest.ingest_stats(targets, cands, new_rows)
    return CollectResult(stats, new_rows, new_products)


# ---- enrichment -----------------------------------------------------------

@dataclass
class EnrichResult:
    counts: DataFrame
    labelled: int
    keyword_rows: int


def _label_counts(store: TableStore) -> DataFrame:
    return reports.sentiment_counts(store.read("reviews"))


def merge_labels(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Reviews with pending (NULL) labels filled from the lexicon, row by row."""
    pending = F.when(F.col("sentiment").isNull(), F.col("review_text"))
    labelled = text.with_lexicon_label(
        reviews.withColumn("_stored", F.col("sentiment")).withColumn("_pending", pending), lexicon, "_pending")
    return labelled.withColumn("sentiment", F.coalesce("_stored", "sentiment")).select(*reviews.columns)


def sentiment_enrichment(store: TableStore, lexicon: DataFrame, nouns: DataFrame | None = None
                         ) -> EnrichResult:
    """Label pending reviews and add their keyword rows in one commit.

    Only the review segments that hold pending rows are rewritten; pending
    reviews are the recently collected ones, so older segments stay as they
    are.  Keyword rows already stored for a (review_id, keyword) are skipped,
    so a retried run adds none twice.  ``nouns`` switches keyword rows from
    regex chunks to dictionary nouns.
    """
    ensure_checkpointing(store.spark)
    snap = store.snapshot()
    stored_kw = store.read("review_keywords", snap)
    touched = store.segments_matching("reviews", F.col("sentiment").isNull(), snap)
    part = store.read("reviews", {"reviews": touched})
    pending = part.where(F.col("sentiment").isNull())
    new_kw = ingest.unseen(text.keyword_frequency(pending, nouns=nouns), stored_kw,
                           ["review_id", "keyword"]).checkpoint()
    merged = merge_labels(part, lexicon)
    labelled = pending.count()
    added = new_kw.count()
    store.commit(append={"review_keywords": new_kw}, rewrite={"reviews": (touched, merged)})
    return EnrichResult(_label_counts(store), labelled, added)


def full_relabel(store: TableStore, lexicon: DataFrame, nouns: DataFrame | None = None) -> DataFrame:
    """Relabel every review and rebuild all keyword rows, in one commit.

    ``nouns`` switches keyword rows from regex chunks to dictionary nouns.
    """
    snap = store.snapshot()
    reviews = store.read("reviews", snap)
    relabelled = text.with_lexicon_label(reviews, lexicon).select(*reviews.columns)
    # A file split can hold millions of reviews, and the store sorts the many keyword rows of each task.
    spread = reviews.select("review_id", "review_text").repartition(tasks_for(reviews, REVIEWS_PER_TASK), "review_id")
    keywords = text.keyword_frequency(spread, nouns=nouns)
    store.commit(replace={"reviews": relabelled, "review_keywords": keywords})
    return _label_counts(store)


def label_upsert_merge(store: TableStore, lexicon: DataFrame) -> DataFrame:
    """Fill pending labels by key and publish the merged reviews table."""
    snap = store.snapshot()
    touched = store.segments_matching("reviews", F.col("sentiment").isNull(), snap)
    merged = merge_labels(store.read("reviews", {"reviews": touched}), lexicon)
    store.commit(rewrite={"reviews": (touched, merged)})
    return store.read("reviews")


def keyword_rows_dedup(store: TableStore) -> DataFrame:
    """Replace the keyword table by one row per (review_id, keyword)."""
    deduped = text.keyword_rows_dedup(store.read("review_keywords"))
    store.commit(replace={"review_keywords": deduped})
    return store.read("review_keywords")


# ---- repairs --------------------------------------------------------------

def review_backfill(store: TableStore, pages: DataFrame) -> DataFrame:
    """Fill missing dates and texts of stored reviews from landed pages; return the changed reviews.

    Only segments with incomplete reviews are read in full and written again.
    """
    ensure_checkpointing(store.spark)
    touched = store.segments_matching("reviews", upkeep.incomplete())
    part = store.read("reviews", {"reviews": touched})
    seen = upkeep.sighted_values(pages, part.where(upkeep.incomplete())).checkpoint()
    filled = upkeep.fill_reviews(part, seen)
    changed = filled.where("changed").drop("changed").checkpoint()
    if not changed.isEmpty():
        store.commit(rewrite={"reviews": (touched, filled.drop("changed"))})
    return changed


def product_cleanup(store: TableStore) -> DataFrame:
    """Give brands and categories one spelling each; return the products.

    What was replaced is stored as the table ``replaced_spellings``.
    """
    products = store.read("products")
    store.commit(replace={"products": upkeep.clean_products(products),
                          "replaced_spellings": upkeep.replaced_spellings(products)})
    return store.read("products")


# ---- export ---------------------------------------------------------------

EXPORTED = "exported_review_facts"


def dashboard_change_export(store: TableStore, out_dir: str) -> DataFrame:
    """Write the review rows that changed since the last call to a new CSV folder in ``out_dir``; return them.

    The exported state is remembered after the folder is complete, so the next
    run makes up for one that failed.  The first run exports every row.
    """
    ensure_checkpointing(store.spark)
    snap = store.snapshot()
    facts = reports.review_facts(store.read("reviews", snap), store.read("products", snap))
    last = store.read(EXPORTED, snap) if snap.get(EXPORTED) else facts.limit(0)
    changes = upkeep.changed_rows(last, facts, "review_id").checkpoint()
    write_csv(changes, f"{run_folder(out_dir, 'changes')}/review_facts.csv")
    store.commit(replace={EXPORTED: facts})
    return changes



def csv_export(df: DataFrame, path: str) -> DataFrame:
    """Write any table as a dashboard CSV folder; one row with ``rows``."""
    rows = write_csv(df, path)
    return _scalar_frame(df.sparkSession, [(rows,)], "rows bigint")


def dashboard_export(store: TableStore, out_dir: str) -> DataFrame:
    """Write review_facts.csv and keyword_facts.csv into ``out_dir``.

    Earlier ones are replaced and stay beside them under a dated name.
    Returns the rows written per file.
    """
    snap = store.snapshot()
    r, p, k = (store.read(n, snap) for n in ("reviews", "products", "review_keywords"))
    out = []
    for name, df in (("review_facts.csv", reports.review_facts(r, p)),
                     ("keyword_facts.csv", reports.keyword_facts(k, r, p))):
        out.append((name, write_csv(df, f"{out_dir.rstrip('/')}/{name}")))
    return _scalar_frame(store.spark, out, "file string, rows bigint")


# ---- weekly run -----------------------------------------------------------

def weekly_review_run(store: TableStore, pages: DataFrame, targets: DataFrame,
                      lexicon: DataFrame, watch_terms: DataFrame, out_dir: str,
                      as_of=None, run_date=None) -> DataFrame:
    """Ingest, relabel, rebuild keywords, write spikes and exports, digest.

    The spike table is stored, and the two CSV folders in ``out_dir`` replace earlier
    ones.  Returns the summary of the tables after the run and its payload.
    """
    crawl_collect(store, pages, targets, run_date)
    return weekly_reports(store, lexicon, watch_terms, out_dir, as_of)


def weekly_reports(store: TableStore, lexicon: DataFrame, watch_terms: DataFrame, out_dir: str, as_of=None) -> DataFrame:
    """What the weekly run does once its posts are stored."""
    full_relabel(store, lexicon)
    issue_spike_check(store, watch_terms)
    dashboard_export(store, out_dir)
    digest = reports.digest_message(reports.run_summary(store.read("reviews"), store.read("review_keywords"), as_of))
    return digest.select("total", "today_new", "positive", "negative", "neutral",
                         "top_neg", "payload")


def report_suite(store: TableStore, watch_terms: DataFrame, out_dir: str) -> DataFrame:
    """All four reports, the spike check and the exports over one snapshot.

    The pruned review columns every report needs are cached once and shared.
    Outputs go to a new subfolder of ``out_dir`` for this run.  Returns
    (report, rows) for each written output.
    """
    snap = store.snapshot()
    r = store.read("reviews", snap).select(
        "review_id", "product_id", "star_rating", "sentiment", "review_date",
        "helpful_cnt", "collected_at").persist()
    p = store.read("products", snap)
    k = store.read("review_keywords", snap)
    out_dir = run_folder(out_dir, "reports")
    outputs = {
        "rating_trend": reports.rating_trend(r, p),
        "sentiment_share": reports.sentiment_share(r, p),
        "top_negative_keywords": reports.top_negative_keywords(k, r),
        "weekly_volume": reports.weekly_volume(r),
        "issue_spikes": reports.issue_spikes(k, r, watch_terms),
    }
    rows = []
    for name, df in outputs.items():
        written = Observation(name)
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        rows.append((name, written.get["rows"]))
    for name, df in (("review_facts.csv", reports.review_facts(r, p)),
                     ("keyword_facts.csv", reports.keyword_facts(k, r, p))):
        rows.append((name, write_csv(df, f"{out_dir}/{name}")))
    r.unpersist()
    return _scalar_frame(store.spark, rows, "report string, rows bigint")


# ---- incremental rating trend ---------------------------------------------

RATING_STATE = "rating_trend_state"
RATING_MERGED = "rating_trend_merged"


def rating_trend_incremental(store: TableStore) -> DataFrame:
    """Merge reviews stored since the last run into the monthly rating state.

    The state holds review_cnt, rated and the sum of ratings per (category,
    year_month); merged review IDs are remembered, so a rerun with no new
    reviews changes nothing.  Reviews of unknown products wait until their
    product is registered.  Returns the trend derived from the state.
    """
    ensure_checkpointing(store.spark)
    snap = store.snapshot()
    reviews = store.read("reviews", snap)
    products = store.read("products", snap)
    merged_ids = store.read(RATING_MERGED, snap) if snap.get(RATING_MERGED) \
        else store.spark.createDataFrame([], "review_id string")
    known = reviews.select("review_id", "product_id", "star_rating", "review_date") \
        .join(products.select("product_id"), "product_id", "left_semi")
    new = ingest.unseen(known, merged_ids, ["review_id"]).checkpoint()
    dated = new.where(F.col("review_date").isNotNull())
    part = dated.groupBy("product_id", F.date_format("review_date", "yyyy-MM").alias("year_month")) \
        .agg(F.count(F.lit(1)).alias("n"), F.count("star_rating").alias("rated"),
             F.sum("star_rating").alias("stars")) \
        .join(products.select("product_id", "category"), "product_id") \
        .groupBy("category", "year_month").agg(F.sum("n").alias("n"), F.sum("rated").alias("rated"),
                                               F.sum("stars").alias("stars"))
    if snap.get(RATING_STATE):
        old = store.read(RATING_STATE, snap)
        keys = ["category", "year_month"]
        both = old.unionByName(part).groupBy(*keys).agg(
            F.sum("n").alias("n"), F.sum("rated").alias("rated"), F.sum("stars").alias("stars"))
    else:
        both = part
    state = both.select("category", "year_month", F.col("n").cast("long"),
                        F.col("rated").cast("long"), F.col("stars").cast("long")).checkpoint()
    store.commit(replace={RATING_STATE: state}, append={RATING_MERGED: new.select("review_id")})
    cur = store.read(RATING_STATE)
    return cur.select("category", "year_month",
                      round_ratio_half_up(F.col("stars"), F.col("rated"), 2).alias("avg_star"),
                      F.col("n").alias("review_cnt")) \
        .orderBy(F.asc_nulls_first("category"), F.asc_nulls_first("year_month"))
