import os
import random

import numpy as np

from cohortcast.llm.toxicity import ExampleIndex, score_toxicity, toxicity_report


def test_nearest_examples_equal_a_full_comparison():
    rng = random.Random(3)
    vectors = []
    for _ in range(400):
        terms = sorted(rng.sample(range(40), rng.randint(1, 6)))
        vectors.append((terms, [rng.randint(1, 4) for _ in terms]))
    idf = np.array([rng.random() + 0.1 for _ in range(40)])
    index = ExampleIndex(vectors, [i % 2 for i in range(400)], list(range(400)), idf, (1.0, 1.0), 0.1)
    dense = np.zeros((400, 40))
    for place, i in enumerate(index.ids.tolist()):
        terms, weight = index.vector(*vectors[i])
        dense[place, terms] = weight
    for terms, counts in vectors[:100]:
        numbers, weight = index.vector(terms, counts)
        cosines = np.sort(dense[:, numbers] @ weight)[::-1][:15]
        assert np.allclose([c for c, _ in index.nearest(terms, counts)], cosines[cosines > 0])


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = (toxicity_report(spark.read.parquet(f"{folder}/documents.parquet"), labels)
            .join(labels, "doc_id").where("held_out and toxic is not null").select("predicted", "toxic").collect())
    hits = sum(r.predicted == r.toxic == 1 for r in rows)
    assert hits / sum(r.toxic for r in rows) > 0.75
    assert hits / sum(r.predicted for r in rows) > 0.9


def test_odd_rows(spark):
    # Made-up insults: "grobble" marks the toxic texts.
    docs = [(i, ("grobbled " if i % 2 else "kindly ") + f"word{i} and more", 1) for i in range(60)]
    docs += [(100, None, 1), (101, "", 1), (102, "grobbling " * 3000, 1), (103, "nothing known", 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(50)] + [(51, None, None), (999, 1, None)],
                                   "doc_id long, toxic int, text string")
    score = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(score) == 64
    assert all((score[i] > 0.5) == bool(i % 2) for i in range(60))
    assert score[102] > 0.5 and max(score[100], score[101], score[103]) < 0.5
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).collect() == []
