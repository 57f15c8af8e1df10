import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from cohortcast.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = ["", " ", "   ", "a", " a", "a ", "Hello  world", "tab\tand\nlines\r\n\n x", "▁ ▁▁a▁ b", "設定を変更してください", "é é ﬁ ① ＡＢ　Ｃ ｶﾞ",
         "nul\x00 \x01 ​ 　", "😀 👩‍👩‍👧 ☃", "<s> </s> <unk> <0x41>", "x" * 3000, "word " * 3000, "½ ̈ ¨", "...  !!"]


def odd_texts():
    rng = random.Random(8)
    letters = "  ab▁é設́ｶﾞ①\t\n　ﬁ😀 "
    return TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(400)]


@pytest.fixture(scope="module")
def mapped_model(tmp_path_factory):
    """The same pieces behind a character map for compatibility forms, with white space squeezed."""
    model = ModelProto.FromString(open(MODEL, "rb").read())
    rules = ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()).normalizer_spec
    assert rules.precompiled_charsmap and rules.remove_extra_whitespaces
    model.normalizer_spec.CopyFrom(rules)
    path = tmp_path_factory.mktemp("model") / "mapped.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize("mapped", [False, True])
def test_ids_and_places_match_the_library(mapped, mapped_model):
    path = mapped_model if mapped else MODEL
    codec, library = PieceCodec(path), SentencePieceProcessor(model_file=path)
    for text in odd_texts():
        ids, starts, ends = codec.encode(text)
        pieces = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [piece.id for piece in pieces], repr(text)
        # The library gives all of a character's bytes to the last of its byte pieces.
        whole = [i for i, piece in enumerate(pieces) if not library.is_byte(piece.id)]
        assert [(starts[i], ends[i]) for i in whole] == [(pieces[i].begin, pieces[i].end) for i in whole], repr(text)


def test_documents_come_back(spark):
    rows = [(i, text, "en") for i, text in enumerate([*odd_texts(), None, "again", "again"])] + [(0, "same id", None), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    encoded = encode_pieces(docs, MODEL)
    assert encoded.columns == ["doc_id", "offset", "ids", "starts", "ends"]
    # Pieces follow one another without a gap.
    assert encoded.where("size(ids) > 0 and (starts[0] <> 0 or slice(starts, 2, size(ids)) <> slice(ends, 1, size(ids) - 1))").isEmpty()
    decoded = decode_pieces(encoded.drop("starts", "ends"), MODEL)
    library = SentencePieceProcessor(model_file=MODEL)
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(
        [(doc, offset, library.decode(library.encode(text or ""))) for doc, text, offset in rows], key=repr)
    assert encode_pieces(docs.limit(0), MODEL).select(F.col("ids")).collect() == []
