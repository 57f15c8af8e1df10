import random

import pytest

from cohortcast.llm import jaccard_join
from cohortcast.llm.jaccard_join import similar_documents

SCHEMA = "doc_id long, text string, size string, node int"


def shingles(text, length):
    for space in "\t\n\v\f\r":
        text = (text or "").replace(space, " ")
    words = ["".join(c.lower() if c.isascii() else c for c in word) for word in text.split(" ") if word]
    return {tuple(words[i:i + length]) for i in range(max(len(words) - length, 0) + 1)} if words else set()


def brute_force(rows, length, percent):
    sets = {doc: shingles(text, length) for doc, text, *_ in rows}
    component = {doc: doc for doc in sets}

    def root(doc):
        while component[doc] != doc:
            doc = component[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {doc: (len(grams), root(doc)) for doc, grams in sets.items()}


def made_up_texts(seed):
    """Random texts, with copies edited again and again, and passages that many texts share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=25))
    texts = [None, "", "  \n", "one", "ONE", "one two", "One\ttwo", "é É", "é é", passage, passage]
    for _ in range(60):
        texts.append(" ".join(rng.choices(words, k=rng.randint(1, 120))) + rng.choice(["", " " + passage]))
    for _ in range(250):
        copy = (rng.choice(texts) or "x").split()
        for _ in range(rng.randint(0, 3)):
            if copy:
                copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    ids = rng.sample(range(-500, 5000), len(texts))
    return [(doc, text, "clash", 7) for doc, text in zip(ids, texts, strict=True)]


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_classes_equal_those_of_comparing_all_pairs(spark, length, percent):
    rows = made_up_texts(length)
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), length, percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == brute_force(rows, length, percent)
    assert len(found) == len(rows)


def test_common_grams_are_compared_in_bands_of_size(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_NODES", 4)
    rows = made_up_texts(7)
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), 3, 60).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == brute_force(rows, 3, 60)


def test_empty_table_gives_no_rows(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
