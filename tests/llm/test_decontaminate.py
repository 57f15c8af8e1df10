import random
import re

from cohortcast.llm.decontaminate import benchmark_passages, contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split(text):
    return WORD.findall((text or "").translate(UPPER))


def brute_force(docs, items, window):
    expected = {}
    for doc, text, _ in docs:
        words, hit, found = split(text), set(), set()
        for item, item_text in items:
            own = split(item_text) if item is not None else []
            length = min(window, len(own))
            windows = {tuple(own[i:i + length]) for i in range(len(own) - length + 1)} if own else set()
            for i in range(len(words) - length + 1 if windows else 0):
                if tuple(words[i:i + length]) in windows:
                    hit.update(range(i, i + length))
                    found.add(str(item))
        expected[doc] = (len(words), len(hit), sorted(found))
    return expected


def made_up_tables():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)] + ["É", "é", "été"]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(40)]
    items += [(3, items[5][1]), (None, "w1"), (90, None), (91, ""), (92, "w1 w1 w1 w1 w1 w1 w1 w1 w1 w1 w1 w1 w1")]
    docs = [(-1, None, "x"), (-2, "", "x"), (-3, "w1 " * 40, "x")]
    for i in range(150):
        text = rng.choices(words, k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            passage = split(rng.choice(items)[1])
            start = rng.randrange(len(passage) + 1)
            text[rng.randrange(len(text) + 1):0] = passage[start:start + rng.randint(5, 30)]
        docs.append((i, rng.choice([" ", "\n", ", "]).join(text).title(), "x"))
    return docs, items


def test_hits_equal_those_of_comparing_all_windows(spark):
    docs, items = made_up_tables()
    doc_table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    item_table = spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(docs, items, 10)
    rows = contamination(doc_table, item_table).collect()
    found = {r.doc_id: (r.n_words, r.n_hit, sorted({p.item_id for p in r.passages})) for r in rows}
    assert found == expected
    assert all(r.contaminated == (r.n_hit > 0) and r.n_items == len(expected[r.doc_id][2]) for r in rows)
    in_blocks = benchmark_passages(doc_table, item_table, block_chars=1000).collect()
    assert {r.doc_id: {tuple(p) for p in r.passages} for r in in_blocks} == \
        {r.doc_id: {tuple(p) for p in r.passages} for r in rows}


def test_repeated_rows_stay_whatever_the_size_of_the_benchmark(spark):
    docs = spark.createDataFrame([(1, "x a b c"), (1, "x a b c"), (1, "d e f"), (2, None), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(i, text) for i, text in enumerate(["a b c", "d e f", "b c", "g h"])], "item_id long, text string")
    whole, in_blocks = (sorted((r.doc_id, r.n_words, r.passages) for r in benchmark_passages(docs, items, block_chars=size).collect())
                        for size in (1000, 4))
    assert in_blocks == whole and [row[:2] for row in whole] == [(1, 3), (1, 4), (1, 4), (2, 0), (2, 0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in contamination(docs, none).collect()] == [(1, 3, 0, 0)]
    assert contamination(docs.limit(0), none).collect() == []
