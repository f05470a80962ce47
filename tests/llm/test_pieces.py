"""Piece encoding against the library's own results; all texts are made up for the tests."""

import os

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from revpulse.llm import pieces

MODEL = f"{os.environ.get('TOKENIZER_DIR', '')}/piece_bpe_32k.model"
TEXTS = ["  Hello  wörld\t\n ﬁn ▁x </s>\0 Ａ가😀é ", "", " ", "\n\n", "a", None, "</s><unk>", "가나다 " * 9_000, "㍿ ｶﾞ ㎏①　x  "]


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("options", [
    {}, {"escape_whitespaces": True}, {"add_dummy_prefix": True},
    {"remove_extra_whitespaces": True, "add_dummy_prefix": True, "escape_whitespaces": True}])
def test_normalises_with_the_same_source_offsets(rule, options):
    library = SentencePieceNormalizer(rule_name=rule, **options)
    own = pieces.Normalizer(ModelProto.FromString(library.serialized_model_proto()))
    assert (own.map is None) == (rule == "identity")
    for text in filter(None, TEXTS):
        normal, offsets = library.normalize(text, with_offsets=True)
        found, origin = own(text.encode())
        assert found.decode() == normal
        starts = [0]
        for character in normal:
            starts.append(starts[-1] + len(character.encode()))
        assert [len(text.encode()[:origin[k]].decode()) for k in starts[:50]] == list(offsets)[:50]
        assert origin[-1] == len(text[:offsets[-1]].encode())


def test_encodes_whole_texts_and_decodes_them(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate([*TEXTS, TEXTS[0]])],
                                 "doc_id long, text string, ids string, starts int")
    rows = {r.doc_id: r for r in pieces.encode_pieces(docs, MODEL).collect()}
    assert len(rows) == len(TEXTS) + 1
    for k, text in enumerate(TEXTS):
        row, data = rows[k], (text or "").encode()
        assert row.ids == library.encode(text or "", add_eos=True)
        assert row.decoded == library.decode(row.ids)
        assert row.ends[-1] == len(data)
        assert b"".join(data[a:b] for a, b in zip(row.starts, row.ends)) == data
    assert rows[len(TEXTS)].ids == rows[0].ids


def test_spans_name_the_bytes_of_each_piece():
    with open(MODEL, "rb") as file:
        coder = pieces.PieceCoder(file.read())
    text = "Hello wörld 😀"
    ids, = coder.encode([text])
    spans = [text.encode()[a:b] for a, b in zip(*coder.spans(text, ids))]
    assert spans[0] == b"Hello" and b"".join(spans) == text.encode() and spans[-1] == b""


def test_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a")], "doc_id long, text string")
    assert [r.doc_id for r in pieces.encode_pieces(docs, MODEL).collect()] == [None, None]
    assert pieces.encode_pieces(docs.limit(0), MODEL).count() == 0
