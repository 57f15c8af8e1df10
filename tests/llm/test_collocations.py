import random
import re
from collections import Counter, defaultdict

import pytest

from cohortcast.llm.collocations import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(docs, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text, _ in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = []
    for lang, found in counts.items():
        usual = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        within = {(part, a) for phrase, a in usual.items() for part in (phrase[1:], phrase[:-1])}
        scored = []
        for phrase, a in usual.items():
            if (phrase, a) not in within:
                score, _, left, right = min((1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k,
                                             found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def made_up_documents():
    rng = random.Random(4)
    common, rare = [f"c{i}" for i in range(6)], [f"R{i}é" for i in range(120)]
    sayings = [rng.choices(common + rare, k=rng.randint(2, 8)) for _ in range(25)]
    docs = [("en", None, 1), (None, "", 1), ("xx", " .,;\n", 1), (None, "a a a a a a a a", 1), ("und", "A a a", 2), ("en", "x" * 5000, 1)]
    for _ in range(400):
        words = []
        for _ in range(rng.randint(1, 12)):
            words += rng.choice(sayings) if rng.random() < 0.4 else [rng.choice(common if rng.random() < 0.8 else rare)]
            words.append(rng.choice(["", "", "", ",", ". ", "\t", "\n"]))
        docs.append((rng.choice(["en", "en", "de"]), " ".join(words), 1))
    return docs + docs[10:20]


@pytest.mark.parametrize(("best", "frontier"), [(5, 4), (40, 30), (10_000, 20_000)])
def test_matches_brute_force(spark, best, frontier):
    docs = made_up_documents()
    given = spark.createDataFrame(docs, "lang string, text string, hash int").repartition(4)
    found = collocations(given, least=4, best=best, frontier_words=frontier)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, 4, best)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
