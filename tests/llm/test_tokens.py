import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortcast.llm import encoding, token_files
from cohortcast.llm.packing import cut_documents, pack_lengths, packed_documents

NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in NAMES]
TEXTS = [None, "", " ", "\n\n", "a  b", "x \n y \n", "The end. The end.\nNext, line", "<|endoftext|> don't 3.14 ...", "é é ÉTÉ İ",
         "long words " * 3000, "long words " * 3000]


def plain_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_strings_of_added_tokens_are_those_tokens():
    # A made-up text with an end mark in it.
    text = "a <|endoftext|> b"
    assert np.frombuffer(encoding.encoder(PATHS[0]).encode(text), "<u4").tolist() == [320, 49407, 321]
    assert np.frombuffer(encoding.encoder(PATHS[1]).encode(text), "<u4").tolist() == plain_ids(PATHS[1], text)


@pytest.mark.parametrize("path", PATHS)
@settings(max_examples=400, deadline=None)
@given(text=st.text(st.sampled_from(list("abT's 've.,_!9\n\t\r \x1c\x85\xa0 　́éÉİΣßǅ한가の<|>")) | st.characters(exclude_categories=["Cs"])))
def test_encoder_equals_the_tokenizer(path, text):
    tokenizer = encoding.encoder(path)
    expected = tokenizer._tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == expected


@given(st.lists(st.integers(0, 9), max_size=400), st.integers(0, 400), st.integers(0, 400))
@settings(max_examples=100, deadline=None)
def test_grammar_round_trip_from_any_position(ids, start, end):
    ids = np.array(ids * 9, np.uint32)
    start, end = sorted((min(start, len(ids)), min(end, len(ids))))
    symbols, rules = token_files.compress(ids, 10)
    assert token_files.expand(symbols, rules, 10).tolist() == ids.tolist()
    shard = {"first_rule": 10, "symbols": symbols.astype("<u2").tobytes(), "rules": rules.astype("<u4").tobytes(),
             "lengths": token_files.rule_lengths(rules, 10).astype("<u4").tobytes()}
    assert token_files.read_ids(shard, start, end).tolist() == ids[start:end].tolist()


@pytest.mark.parametrize("first_rule", [1000, 1 << 16, 250_000])
def test_a_symbol_can_stand_for_a_long_passage(first_rule):
    passage = np.random.default_rng(3).permutation(first_rule)[:512].astype(np.uint32)
    ids = np.tile(passage, 400)
    symbols, rules = token_files.compress(ids, first_rule)
    assert len(symbols) <= 40 and token_files.rule_lengths(rules, first_rule).max() >= 512
    assert (token_files.expand(symbols, rules, first_rule) == ids).all()


def test_token_files_hold_every_document_in_order(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(i * 7 % 11, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, start string")
    rows = token_files.token_file_report(docs, PATHS[0], f"{scratch}/tokens").orderBy("doc_id").collect()
    start = 0
    for row, (_, text) in zip(rows, sorted((i * 7 % 11, text) for i, text in enumerate(map(str, range(11)))), strict=True):
        ids = np.array([*plain_ids(PATHS[0], TEXTS[int(text)]), 2], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_file_report(docs.limit(0), PATHS[0], f"{scratch}/none").collect() == []


def test_packed_sequences_have_no_gaps(spark):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS * 3)], "doc_id long, text string, length int")
    rows = packed_documents(docs, PATHS[1]).collect()
    sequences, pieces = {}, {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        pieces.setdefault(row.doc_id, []).append(row)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) == -(-sum(r.length for r in rows) // 1024)
    for doc, own in pieces.items():
        ids = [*plain_ids(PATHS[1], TEXTS[doc % len(TEXTS)]), 2]
        own.sort(key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1].tolist()]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 1024 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in own)
    assert packed_documents(docs.limit(0), PATHS[1]).collect() == []
    assert cut_documents(docs, PATHS[1]).count() == len(rows)


def test_pieces_are_handed_on_a_few_at_a_time():
    class Documents:
        """Takes the place of a DataFrame and returns the function that its tasks would run."""

        def select(self, *columns):
            return self

        def mapInArrow(self, function, schema):
            return function

    # Made-up texts, all of which arrive in one batch.
    texts = ["long words " * 1500, "short", None] * 1000
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    batches = list(cut_documents(Documents(), PATHS[1])(iter([batch])))
    assert max(b.nbytes for b in batches) < 5_000_000 < sum(b.nbytes for b in batches)
    assert sorted({doc for b in batches for doc in b.column(0).to_pylist()}) == list(range(len(texts)))


def test_local_search_reaches_the_fewest_sequences():
    rng = random.Random(2)
    for _ in range(20):
        # Cut full sequences into pieces: a perfect packing exists.
        lengths = []
        for _ in range(200):
            cuts = sorted(rng.sample(range(1, 1024), rng.randint(1, 5)))
            lengths += np.diff([0, *cuts, 1024]).tolist()
        bins = pack_lengths(lengths)
        assert sorted(i for items in bins for i in items) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in items) <= 1024 for items in bins)
        assert len(bins) <= 202


def test_many_equal_documents_and_any_lengths_keep_within_a_sequence():
    assert len(pack_lengths([600] * 20_000)) == 20_000
    rng = random.Random(4)
    lengths = [rng.randint(1, 1024) for _ in range(5_000)]
    bins = pack_lengths(lengths)
    assert sorted(i for items in bins for i in items) == list(range(len(lengths)))
    assert max(sum(lengths[i] for i in items) for items in bins) <= 1024
    assert len(bins) <= -(-sum(lengths) // 1024) * 1.01
