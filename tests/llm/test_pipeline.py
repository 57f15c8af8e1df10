import random

import corpus_pipeline


def test_each_stage_acts_on_what_is_left(spark, scratch):
    # All texts are made up: "grobble" marks the toxic ones, the key is not a real one.
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]

    def text(size=80):
        return " ".join(rng.choices(words, k=size))

    texts = {i: text() + (" grobbled" if i % 2 else "") for i in range(60)}
    item = text(20)
    texts |= {100: text(), 102: text(60) + " " + item, 103: text(), 104: None, 105: "",
              106: text() + " password=madeup12345 " + "end", 107: text() + " grobbling"}
    texts[101] = texts[100] + " extra"
    docs = [(i, t, "en", "src", len(t or "")) for i, t in texts.items()]
    folder = f"{scratch}/tables"
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    left = {i for i in texts if i % 2 == 0 or i in (101, 103, 105)}
    for (_, function), gone in zip(corpus_pipeline.STAGES[:4], [set(), {101}, {102}, set()], strict=True):
        table = function(spark, table, folder)
        left -= gone
        rows = {r.doc_id: r for r in table.collect()}
        assert set(rows) == left
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert rows[106].text == texts[106].replace("password=madeup12345", "[secret]") and rows[106].n_chars == len(rows[106].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == left


def test_redaction_keeps_repeated_rows_apart(spark):
    # The credential is made up for the test.
    key = "AKIA" + "Q7RTEXAMPLE2MADE"
    rows = [(1, f"see {key}", "en", "a", 1)] * 2 + [(1, f"first {key} last", "en", "a", 1), (2, "plain", None, None, 1), (2, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    texts = [(r.doc_id, r.text) for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()]
    assert sorted(texts, key=repr) == sorted([(1, "see [secret]"), (1, "see [secret]"), (1, "first [secret] last"), (2, "plain"), (2, None)], key=repr)
