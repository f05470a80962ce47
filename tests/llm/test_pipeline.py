"""The corpus pipeline on documents whose ids are null or repeated.  All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from revpulse.llm.storage import stored

COLUMNS = "doc_id long, text string, lang string, source string"


def made_up_texts(n):
    draw = random.Random(5)
    return [" ".join("".join(draw.choices(["ka", "lo", "mi", "tu", "se"], k=4)) for _ in range(30)) for _ in range(n)]


@pytest.mark.parametrize("lang", ["aa", None])
def test_no_clean_document_is_lost_for_its_id(spark, lang):
    """All different but for one copy; ids are null, shared or unique."""
    texts = made_up_texts(30)
    ids = [None] * 10 + [7] * 10 + list(range(100, 110))
    rows = list(zip(ids, texts)) + [(7, "12 34"), (None, None), (7, texts[0] + " ")]
    docs = stored(spark.createDataFrame([(i, t, lang if k else None, "s") for k, (i, t) in enumerate(rows)], COLUMNS)
                  .repartition(3), "made-up")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        left = [(r["doc_id"], r["text"].strip()) for r in docs.collect()]
        assert {t for _, t in left} == set(texts), name
        assert len(left) == (31 if name == "language" else 30), name
        assert {r["lang"] for r in docs.collect()} == {lang}
    batches = corpus_pipeline.pack_batches(spark, docs, "").collect()
    assert sorted(r["text"].strip() for r in batches) == sorted(texts)
    assert len({(r["row_key"], r["piece"]) for r in batches}) == 30 and all(r["batch_id"] for r in batches)


def test_long_texts_come_back_from_their_pieces(spark):
    text = " \n".join(f"w{i}" for i in range(5_000))
    docs = stored(spark.createDataFrame([(1, text, "aa", "s"), (1, None, "aa", "s"), (None, " ", "aa", "s")], COLUMNS), "made-up")
    rows = sorted(corpus_pipeline.pack_batches(spark, docs, "").collect(), key=lambda r: (-r["length"], r["piece"]))
    assert [r["length"] for r in rows] == [2048, 2048, 904, 0, 0]
    assert "".join(r["text"] for r in rows[:3]) == text


def test_empty_table(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
