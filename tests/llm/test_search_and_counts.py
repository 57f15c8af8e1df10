import os
import random

import numpy as np
import sentencepiece
from tokenizers import Tokenizer, models
from cohortcast.llm.vector_search import nearest_vectors, whole_vectors
from cohortcast.llm.word_pieces import UNKNOWN, PieceAutomaton, count_pieces


def test_automaton_equals_greedy_word_pieces():
    rng = random.Random(4)
    for _ in range(30):
        initial = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        inner = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        automaton = PieceAutomaton(initial, inner)
        vocabulary = {piece: i for i, piece in enumerate(["[UNK]", *sorted(initial), *("##" + p for p in sorted(inner))])}
        greedy = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]"))
        for _ in range(300):
            word = "".join(rng.choices("abcd", [9, 9, 9, 1], k=rng.randint(1, 12)))
            ids = greedy.encode(word).ids
            assert automaton.count(word) == (1 + UNKNOWN if ids == [0] else len(ids)), (word, initial, inner)


def test_piece_counts_of_odd_texts(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, None, 1), (2, " \n", 1), (3, "the the", 1), (4, "the " * 50_000, 1), (5, "\U0001f9ff the", 1)],
                                 "doc_id long, text string, n_words int")
    found = {r.doc_id: tuple(r)[1:] for r in count_pieces(docs, model).collect()}
    # The character without a piece is the mark of the word's start and four bytes.
    assert found == {1: (0, 0, 0), 2: (0, 0, 0), 3: (2, 2, 0), 4: (50_000, 50_000, 0), 5: (2, 6, 0)}
    assert count_pieces(docs.limit(0), model).collect() == []


def test_words_without_a_piece_for_their_start(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i)}

    def greedy(rest: str) -> int:
        pieces = 0
        while rest:
            size = next((n for n in range(min(len(rest), 50), 0, -1) if rest[:n] in vocabulary), 0)
            pieces += 1 if size else len(rest[0].encode())
            rest = rest[size or 1:]
        return pieces

    words = ["ñado", "élèves", "設定を変更してください", "a\U0001f9ffb", "\U0001f9ff", "naïveté", "a▁b", "▁", "ß", "zzzz\u0378q"]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    found = {words[r.doc_id]: (r.n_tokens, r.n_unknown) for r in count_pieces(docs, path).collect()}
    assert found == {word: (greedy("▁" + word), 0) for word in words}
    assert found["設定を変更してください"] == (12, 0)


def test_bytes_stand_for_letters_without_a_piece():
    automaton = PieceAutomaton(["", "ab"], ["bcd", "é"], in_bytes=True)
    assert {word: automaton.count(word) for word in ("ab", "a", "bcd", "bcé", "abc", "ü")} == {
        "ab": 1, "a": 2, "bcd": 2, "bcé": 4, "abc": 2, "ü": 3}
    assert PieceAutomaton(["", "ab"], ["c"]).count("cc") == 3


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=40)], "x") for i in range(900)]
    rows += [(i, rows[7][1], "x") for i in range(900, 1200)] + [(2000, None, "x"), (2001, [None] * 40, "x"),
             (2002, [float("nan")] * 40, "x"), (2003, [float("inf")] * 40, "x"), (2020, [0.5], "x"), (2021, [1.0], "x"), (2040, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string").repartition(5)
    vectors = whole_vectors(table, 64)
    found = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = np.floor(np.array([e for _, e, _ in rows[:1200]], np.float32).astype(float) * 64).astype(int)
    scores = whole @ whole.T
    for query in range(0, 1200, 20):
        order = [i for i in np.lexsort((np.arange(1200), -scores[query])) if i != query][:20]
        assert found.pop(query) == {n + 1: (i, scores[query, i]) for n, i in enumerate(order)}
    assert found == {2020: {1: (2021, 32 * 64)}}
    assert nearest_vectors(vectors.limit(0), vectors.limit(0), 3).collect() == []
