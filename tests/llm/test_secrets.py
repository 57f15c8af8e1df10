import hashlib
import re

from cohortcast.llm.secrets import scan_secrets, secret_report

# All credentials in this file are made up for the test.
KEY = "AKIA" + "Q7RTEXAMPLE2MADE"
HEX_KEY = "0123456789abcdef" * 2
OPAQUE = "zQ8kLm3Xv9Tr2Wp6Yb4Nc7Hd"
TEXTS = [
    (1, f"token = '{HEX_KEY}' and {KEY}", "a"),
    (2, f"é API_KEY: short password=longenough1 {KEY}", "b"),
    (3, f"see {KEY}", "c"),
    (4, None, "a"),
    (5, "", None),
    (6, f"password=api_key:abcdefghij x{HEX_KEY}f {OPAQUE}", "a"),
    (7, "SECRET\"  :  \"=abc.def-12 AKIA12 tokenabc=12345678 toKen=ſecret_kelvin", "b"),
    (8, f"{KEY} {KEY}\n" * 3, "a"),
    (9, "plain words " * 2000 + OPAQUE, "a"),
]


def base_spans(text):
    """The three plain patterns, each on its own over the whole text."""
    word = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
    patterns = [("assign", "(" + word + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
                ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    found = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, pattern, group, least)
             in enumerate(patterns) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [span for *_, span in sorted(found)]


def test_base_spans_equal_plain_patterns(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in secret_report(docs).collect()}
    assert len(rows) == len(TEXTS)
    for doc, text, _ in TEXTS:
        base = base_spans(text)
        row = rows[doc]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), text
        assert [row.n_assign, row.n_access, row.n_hex] == \
            [sum(s.startswith(kind) for s in base) for kind in ("assign", "access", "hex")]
        assert set(base) <= set(row.spans.split(",")) | {""}
    assert "opaque" in rows[6].spans and "opaque" in rows[9].spans


def test_widely_copied_secrets_are_examples(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string, source string")
    found = {r.doc_id: {(s.kind, s.owners, s.live) for s in r.secrets} for r in scan_secrets(docs).collect()}
    assert found[3] == {("access", 3, False)}
    assert ("opaque", 1, True) in found[6]
    assert found[4] == found[5] == set()
    assert scan_secrets(docs.limit(0)).collect() == []


def test_repeated_rows_and_shared_ids_keep_their_own_counts(spark):
    docs = [(1, f"see {KEY}", "a", "x", 5)] * 2 + [(1, f"{HEX_KEY} {HEX_KEY}", "a", "x", 5), (None, f"see {KEY}", "b", "x", 5), (None, None, None, None, None)]
    # The last columns have names that the scan uses itself.
    given = spark.createDataFrame(docs, "doc_id long, text string, source string, secret string, row int")
    counts = sorted(((r.doc_id, r.n_access, r.n_hex, r.spans) for r in secret_report(given).collect()), key=repr)
    once = f"access:4:{4 + len(KEY)}"
    assert counts == sorted([(1, 1, 0, once), (1, 1, 0, once), (1, 0, 2, "hex:0:32,hex:33:65"), (None, 1, 0, once), (None, 0, 0, "")], key=repr)
