import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cohortcast.llm.manifest import build_manifest, document_hash, proof_hash, root_from

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _order string, tree int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc):
    values = (doc[0], doc[3], doc[2], doc[4], doc[1])
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top of a list of nodes and, for each, the siblings on its way there."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places, strict=True):
            first = place - place % 8
            path += nodes[first:place] + nodes[place + 1:first + 8]
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        places = [place // 8 for place in places]
    return nodes[0], paths


def brute_force(docs):
    groups = {}
    for doc in docs:
        groups.setdefault(doc[2], []).append(doc)
    names = sorted(groups, key=lambda name: b"" if name is None else b"=" + name.encode())
    rows, subroots, within = [], [], []
    for name in names:
        members = sorted(groups[name], key=lambda doc: (doc[0] is not None, doc[0] or 0, leaf(doc)))
        subroot, paths = climb([leaf(doc) for doc in members])
        subroots.append(subroot)
        within.append((members, paths))
    root, above = climb(subroots)
    for (members, paths), subroot, upper in zip(within, subroots, above, strict=True):
        rows += [(doc[0], leaf(doc), subroot, root, sha("".join(path + upper))) for doc, path in zip(members, paths, strict=True)]
    return rows


def made_up_documents():
    rng = random.Random(3)
    docs = [(i, "Ab " * rng.randint(0, 5), "en", "web", i, "x", 1) for i in range(0, 700, 7)]
    docs += [(i, f"é{i}", None, None, None, None, None) for i in range(9)]
    # Groups of one row, of a full run, and of one row more; and more groups than fit one run.
    docs += [(1, None, "de", "a:b", 0, "y", 2), (2, "", "", "-", 0, "y", 2)]
    docs += [(i, "t", "fr", "web", 1, "y", 2) for i in range(8)] + [(i, "t", "ü", "web", 1, "y", 2) for i in range(9)]
    docs += [(i, "z", f"l{i}", "web", 1, "y", 2) for i in range(12)]
    # Repeated rows, one id with two texts, and a row without an id.
    docs += [docs[0], docs[0], (7, "other", "en", "web", 1, "x", 1), (None, "no id", "en", "web", 1, "x", 1)]
    rng.shuffle(docs)
    return docs


def test_roots_and_proofs_match_brute_force(spark):
    docs = made_up_documents()
    given = spark.createDataFrame(docs, SCHEMA).repartition(5)
    rows = build_manifest(given.withColumn("leaf", document_hash()), "lang", "doc_id")
    assert rows.columns == [*given.columns, "leaf", "subroot", "root", "proof"]
    found = rows.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("proof"))).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(brute_force(docs), key=repr)
    assert rows.where(root_from(F.col("leaf"), F.col("proof")) == F.col("root")).count() == len(docs)
    changed = document_hash(F.concat(F.coalesce("text", F.lit("")), F.lit("!")))
    assert rows.where(root_from(changed, F.col("proof")) == F.col("root")).count() == 0


@pytest.mark.parametrize("count", [0, 1])
def test_tables_without_a_tree(spark, count):
    docs = made_up_documents()[:count]
    rows = build_manifest(spark.createDataFrame(docs, SCHEMA).withColumn("leaf", document_hash()), "lang", "doc_id").collect()
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in rows] == [(leaf(doc),) * 3 + ([],) for doc in docs]
