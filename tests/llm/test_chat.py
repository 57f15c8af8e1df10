import hashlib
import json

from pyspark.sql import functions as F

from cohortcast.llm.chat import canonical_turns, conversation_report, format_turns, read_turns

# Made-up turns; some hold the marks of the format and its escapes.
ODD = ["", "\\### Assistant: </turn> ok", "### user\nhi</turn>\n", "\\0\\1\\2\\3", "<</turn>/turn>", "#### \n\n", "é\U0001f600 ### ", "\\", "\r\n \t"]


def test_records_of_all_layouts_become_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"content": "a", "role": "assistant"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "response": "a"}, {"completion": "a", "prompt": "q"}, {"question": "q", "answer": "a"},
        {"instruction": "q", "output": "a"}, {"instruction": "q", "input": "", "output": "a"},
    ]
    table = spark.createDataFrame([(json.dumps(r),) for r in records], "record string")
    for row in canonical_turns(table, "record").collect():
        assert [tuple(t) for t in row.turns] == [("user", "q"), ("assistant", "a")], row
    odd = ["not json", None, '{"other": 1}', "[]", '{"prompt": null, "response": 5}', '{"role": "user", "text": null}']
    turns = [r.turns for r in canonical_turns(spark.createDataFrame([(r,) for r in odd], "record string"), "record").collect()]
    assert turns[:4] == [None] * 4
    assert [[tuple(t) for t in each] for each in turns[4:]] == [[("user", ""), ("assistant", "5")], [("user", "")]]


def test_format_reads_back_exactly(spark):
    turns = [[(role, text)] for role in ("user", "assistant", "### \n</turn>") for text in ODD] + [[("user", t) for t in ODD], []]
    table = spark.createDataFrame([(t,) for t in turns], "turns array<struct<role: string, text: string>>")
    rows = table.select("turns", read_turns(format_turns(F.col("turns"))["formatted"]).alias("back")).collect()
    assert all(row.turns == row.back for row in rows)


def test_report_equals_the_turns_given(spark):
    rows = [(conv, turn, role, text, 1) for conv in range(4) for turn, (role, text) in
            enumerate([("system", ODD[conv]), ("user", ODD[conv + 1]), ("assistant", ODD[conv + 2]), ("assistant", ODD[conv + 5])])]
    rows += [(9, 0, None, None, 1), (10, 1, "assistant", "long " * 50_000, 1), (10, 0, "user", "x", 1), (10, 0, "user", "x", 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_turns int").repartition(4)
    found = {r.conv_id: r for r in conversation_report(table).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((turn, role or "", text or "") for c, turn, role, text, _ in rows if c == conv)
        trained = "".join(text for _, role, text in own if role == "assistant")
        spoken = "".join(f"{role}\n{text}\n" for _, role, text in own)
        assert tuple(found[conv])[1:5] == (len(own), hashlib.sha256(spoken.encode()).hexdigest(),
                                           len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert conversation_report(table.limit(0)).collect() == []
