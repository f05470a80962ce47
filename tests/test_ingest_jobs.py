"""Ingest rules, store commits, reruns and exports on hand-made tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from revpulse import schemas
from revpulse.operators import ingest
from revpulse.plans import jobs
from revpulse.sources.csv import read_csv
from revpulse.sources.store import TableStore

RUN = dt.datetime(2025, 1, 6, 9, 0, 0)
# Made-up search responses: links, titles and dates are invented for the test.
L = "https://blog.example/"


def _item(title, desc, link, postdate):
    return {"title": title, "description": desc, "link": link, "postdate": postdate, "bloggername": "b"}


def _pages(spark):
    rows = [
        (RUN, 0, 1, 100, 3, [_item("<b>소음</b> 후기", "냄새 &amp; 소음", L + "1", "20250102"),
                             _item("<b></b>", None, L + "2", "20250102"),
                             _item(None, "만족", L + "3", None)]),
        (RUN, 1, 1, 100, 3, [_item("중복", "글", L + "1", "20250103"),
                             _item("&lt;b&gt;", "최고", None, "20250104"),
                             _item("두번째", None, None, "20250105")]),
        (RUN, 2, 1, 100, 0, []),
        (RUN, 2, 101, 100, 1, [_item("무시", None, L + "2", "20250106")]),
        (RUN, 0, 1, 100, 3, None),  # a failed copy would be a different row; keep copies identical below
    ]
    rows = rows[:4] + [rows[0]]  # an identical repeated page
    return spark.createDataFrame(rows, schemas.SEARCH_PAGES)


def _targets(spark):
    return spark.createDataFrame([(0, "공기청정기", "q0"), (1, "로봇청소기", "q1"), (2, "건조기", "q2")],
                                 schemas.SEARCH_TARGETS)


def test_normalize_and_first_arrival(spark):
    cands = ingest.review_normalize(ingest.target_batches(_pages(spark), _targets(spark)))
    new = ingest.review_insert_new(cands, spark.createDataFrame([], schemas.REVIEWS))
    got = sorted((r.review_id, r.product_id, r.review_text, r.review_date) for r in new.collect())
    assert got == [
        ("328f3380d21837f5", "공기청정기", "소음 후기 냄새 & 소음", dt.date(2025, 1, 2)),
        ("4ad1905d7fa02a02", "공기청정기", "만족", None),
        ("d41d8cd98f00b204", "로봇청소기", "<b> 최고", dt.date(2025, 1, 4)),
    ]


def test_collect_counts_and_replay(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.ensure_tables()
    res = jobs.crawl_collect(store, _pages(spark), _targets(spark), run_date="2025-01-06")
    stats = {r.category: (r.parsed, r.new) for r in res.stats.collect()}
    assert stats == {"공기청정기": (2, 2), "로봇청소기": (3, 1), "건조기": (0, 0), None: (5, 3)}
    assert store.read("products").count() == 3
    again = jobs.crawl_collect(store, _pages(spark), _targets(spark), run_date="2025-01-06")
    assert {r.category: r.new for r in again.stats.collect()}[None] == 0
    assert store.read("reviews").count() == 3 and store.read("products").count() == 3


def _stored(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    reviews = spark.createDataFrame([
        ("r1", "p1", 5, "정말 조용하고 만족", None, dt.date(2024, 11, 3), 0, dt.datetime(2024, 12, 29, 23, 59, 59)),
        ("r2", "p1", 2, "소음 소음 불만", None, dt.date(2024, 12, 10), 0, dt.datetime(2024, 12, 30)),
        ("r3", "p9", None, "고장 반품", "neutral", None, 0, dt.datetime(2025, 1, 6, 9)),
    ], schemas.REVIEWS)
    products = spark.createDataFrame([("p1", "A", "Air", "공기청정기", 300000, dt.date(2024, 7, 1))],
                                     schemas.PRODUCTS)
    store.commit(replace={"reviews": reviews, "products": products,
                          "review_keywords": spark.createDataFrame([], schemas.REVIEW_KEYWORDS)})
    lex = spark.createDataFrame([("만족", "positive"), ("조용", "positive"), ("소음", "negative"),
                                 ("불만", "negative"), ("고장", "negative")], "term string, polarity string")
    return store, lex


def test_enrichment_retry_adds_nothing(spark, scratch):
    store, lex = _stored(spark, scratch)
    first = jobs.sentiment_enrichment(store, lex)
    assert first.labelled == 2
    labels = {r.review_id: r.sentiment for r in store.read("reviews").collect()}
    assert labels == {"r1": "positive", "r2": "negative", "r3": "neutral"}
    n_kw = store.read("review_keywords").count()
    again = jobs.sentiment_enrichment(store, lex)
    assert again.labelled == 0 and again.keyword_rows == 0
    assert store.read("review_keywords").count() == n_kw


def test_full_relabel_sorts_the_keyword_rows_of_few_reviews_at_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "REVIEWS_PER_TASK", 100)
    store = TableStore(spark, scratch + "/store")
    reviews = spark.range(1_500).selectExpr("string(id) review_id", "'소음 냄새 소음' review_text").coalesce(1)
    store.commit(replace={"reviews": reviews})
    jobs.full_relabel(store, spark.createDataFrame([("소음", "negative")], schemas.TABLES["sentiment_lexicon"]))
    files = store.read("review_keywords").groupBy(F.input_file_name()).count().collect()
    assert len(files) == 15 and sum(f["count"] for f in files) == 3_000


def test_full_relabel_replaces_everything(spark, scratch):
    store, lex = _stored(spark, scratch)
    counts = {r.sentiment: r.cnt for r in jobs.full_relabel(store, lex).collect()}
    assert counts == {"positive": 1, "negative": 2}
    kw = store.read("review_keywords")
    assert kw.count() == kw.select("review_id", "keyword").distinct().count()
    before = sorted(map(tuple, kw.collect()))
    jobs.full_relabel(store, lex)
    assert sorted(map(tuple, store.read("review_keywords").collect())) == before


def test_csv_export_bom_and_round_trip(spark, scratch):
    store, _ = _stored(spark, scratch)
    out = os.path.join(scratch, "out")
    rows = {r.file: r.rows for r in jobs.dashboard_export(store, out).collect()}
    assert rows == {"review_facts.csv": 2, "keyword_facts.csv": 0}
    parts = [p for p in os.listdir(os.path.join(out, "review_facts.csv")) if p.endswith(".csv")]
    for p in parts:
        with open(os.path.join(out, "review_facts.csv", p), "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"
    from revpulse.operators.reports import review_facts
    facts = review_facts(store.read("reviews"), store.read("products"))
    back = read_csv(spark, os.path.join(out, "review_facts.csv"), facts.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, facts.collect()))
    jobs.dashboard_export(store, out)  # replaces the first
    assert read_csv(spark, os.path.join(out, "review_facts.csv"), facts.schema).count() == 2


def test_summary_digest(spark, scratch):
    from revpulse.operators import reports
    store, lex = _stored(spark, scratch)
    jobs.full_relabel(store, lex)
    s = reports.digest_message(reports.run_summary(store.read("reviews"), store.read("review_keywords"),
                                                   "2025-01-06")).first()
    assert (s.total, s.today_new, s.positive, s.negative, s.neutral) == (3, 1, 1, 2, 0)
    assert s.top_neg == ["고장", "반품", "불만"]  # one negative review each; ties by code point
    assert s.text.splitlines()[4] == "• 부정 상위 키워드: `고장`, `반품`, `불만`"
    import json
    assert json.loads(s.payload) == {"text": s.text}


def test_incremental_rating_trend_any_split(spark, scratch):
    from revpulse.operators import reports
    store, _ = _stored(spark, scratch)
    all_reviews = store.read("reviews")
    products = store.read("products")
    part = all_reviews.where(F.col("review_id") == "r1")
    store.commit(replace={"reviews": part})
    jobs.rating_trend_incremental(store)
    store.commit(replace={"reviews": all_reviews})
    got = jobs.rating_trend_incremental(store).collect()
    again = jobs.rating_trend_incremental(store).collect()
    want = reports.rating_trend(all_reviews, products).collect()
    assert got == want == again


def test_enrichment_rewrites_only_pending_segments(spark, scratch):
    store, lex = _stored(spark, scratch)
    # a second, fully labelled segment must be left as it is
    extra = spark.createDataFrame([("r4", "p1", 4, "만족", "positive", None, 0, dt.datetime(2025, 1, 7))],
                                  schemas.REVIEWS)
    store.commit(append={"reviews": extra})
    labelled_seg = store.snapshot()["reviews"][-1]
    jobs.sentiment_enrichment(store, lex)
    segs = store.snapshot()["reviews"]
    assert labelled_seg in segs and len(segs) == 2
    assert store.read("reviews").where(F.col("sentiment").isNull()).count() == 0
    assert store.read("reviews").count() == 4


def test_weekly_run_is_idempotent(spark, scratch):
    from revpulse.sources.tables import read_tables
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = read_tables(spark, folder)
    store = jobs.store_from_folder(spark, folder, os.path.join(scratch, "store"))
    out = os.path.join(scratch, "out")
    args = (t.search_pages, t.search_targets, t.sentiment_lexicon, t.watch_terms, out)
    first = jobs.weekly_review_run(store, *args).collect()
    n_reviews, n_kw = store.read("reviews").count(), store.read("review_keywords").count()
    second = jobs.weekly_review_run(store, *args).collect()
    assert first == second
    assert store.read("reviews").count() == n_reviews
    assert store.read("review_keywords").count() == n_kw
    assert store.has("issue_spikes")
    names = sorted(os.listdir(out))  # the first run's exports are kept under dated names
    assert [n.split(".until-")[0] for n in names] == ["keyword_facts.csv"] * 2 + ["review_facts.csv"] * 2


def test_digest_without_negative_keywords_has_no_backticks(spark):
    from revpulse.operators import reports
    row = spark.createDataFrame([(5, 1, 0, 0, 5, [])], "total long, today_new long, positive long, negative long, "
                                                        "neutral long, top_neg array<string>")
    assert reports.digest_message(row).first().text.endswith("• 부정 상위 키워드: ")
    some = reports.digest_message(row.withColumn("top_neg", F.array(F.lit("가"), F.lit("나")))).first()
    assert some.text.endswith(": `가`, `나`")


def test_report_suite_matches_single_reports(spark, scratch):
    from revpulse.operators import reports
    from revpulse.sources.tables import read_tables
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = read_tables(spark, folder)
    store = jobs.store_from_folder(spark, folder, os.path.join(scratch, "store"))
    got = {r.report: r.rows for r in jobs.report_suite(store, t.watch_terms, os.path.join(scratch, "out")).collect()}
    want = {
        "rating_trend": reports.rating_trend(t.reviews, t.products).count(),
        "sentiment_share": reports.sentiment_share(t.reviews, t.products).count(),
        "top_negative_keywords": reports.top_negative_keywords(t.review_keywords, t.reviews).count(),
        "weekly_volume": reports.weekly_volume(t.reviews).count(),
        "issue_spikes": reports.issue_spikes(t.review_keywords, t.reviews, t.watch_terms).count(),
        "review_facts.csv": reports.review_facts(t.reviews, t.products).count(),
        "keyword_facts.csv": reports.keyword_facts(t.review_keywords, t.reviews, t.products).count(),
    }
    assert got == want


def test_rating_trend_counts_products_registered_later(spark, scratch):
    from revpulse.operators import reports
    store, _ = _stored(spark, scratch)
    products = store.read("products")
    store.commit(replace={"products": products.limit(0)})
    assert jobs.rating_trend_incremental(store).count() == 0
    store.commit(replace={"products": products})
    assert jobs.rating_trend_incremental(store).collect() == \
        reports.rating_trend(store.read("reviews"), products).collect()


def test_folder_with_a_space_and_without_keywords(spark, scratch):
    given = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = os.path.join(scratch, "my data")
    for name in ("reviews", "products", "sentiment_lexicon", "watch_terms"):
        spark.read.parquet(f"{given}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    store = jobs.store_from_folder(spark, folder, os.path.join(scratch, "my store"))
    counts = {r["table_name"]: r["row_count"] for r in jobs.schema_init(store).collect()}
    assert counts["review_keywords"] == 0 and counts["reviews"] > 0
    jobs.sentiment_enrichment(store, spark.read.parquet(f"{folder}/sentiment_lexicon.parquet"))
    assert store.read("reviews").where("sentiment is null").count() == 0
    assert store.read("review_keywords").count() > 0
    spikes = jobs.issue_spike_check(store, spark.read.parquet(f"{folder}/watch_terms.parquet"))
    assert sorted(spikes.collect()) == sorted(store.read("issue_spikes").collect())
