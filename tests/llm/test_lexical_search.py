"""Ranked search against a plain version that scores every document for every query, on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np

from reelstar.llm import lexical_search

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k=10):
    texts = [(doc_id, Counter(words_of(text))) for doc_id, text in docs]
    texts = [(doc_id, counts, sum(counts.values())) for doc_id, counts in texts if counts]
    total, holders = sum(n for _, _, n in texts), Counter(word for _, counts, _ in texts for word in counts)
    found = {}
    for item_id, text in items:
        scored = []
        for doc_id, counts, n in texts:
            m = 100 - 75 + 75 * n * len(texts) // total
            score = sum(math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * holders[word] + 1)))
                        * (1_000_000_000 * counts[word] // (1000 * counts[word] + 8 * m))
                        for word in words_of(text) if word in counts)
            if score > 0:
                scored.append((-score, doc_id))
        found[item_id] = [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return {item_id: rows for item_id, rows in found.items() if rows}


def test_search_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BLOCK", 7)
    draw = random.Random(5)
    vocabulary = ["The", "of", "été", "x1", "Ärger", "no", "日本", "a"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(draw.choice(vocabulary[:1 + int(len(vocabulary) * draw.random())]) for _ in range(n))
    docs = [(i, text(draw.randint(1, 60))) for i in range(300)]
    docs += [(i, docs[3][1]) for i in range(400, 420)]  # ties
    docs += [(500, None), (501, ""), (502, "?! _"), (503, "w1 " * 30_000), (504, "THE the The")]
    items = [(f"q{i}", text(draw.randint(1, 25))) for i in range(30)]
    items += [("none", None), ("empty", " "), ("unknown", "nowhere"), ("often", "w1 w1 w1 the")]
    shuffled = spark.createDataFrame([(d, "clash", t, 1) for d, t in docs], "doc_id long, score string, text string, rank int").repartition(5)
    queries = spark.createDataFrame(items + items[:2], "item_id string, text string")
    found = {}
    for row in lexical_search.search(shuffled, queries).orderBy("item_id", "rank").collect():
        found.setdefault(row.item_id, []).append((row["rank"], row.doc_id, row.score))
    assert found == plain_search(docs, items)
    assert lexical_search.search(shuffled.limit(0), queries).count() == 0
    assert lexical_search.search(shuffled, queries.limit(0)).count() == 0


def test_shared_sums_are_used_and_exact():
    queries = [[0, 1, 2, 5], [0, 1, 2, 6, 6], [0, 1, 2, 7], [3], [6, 6, 4]]
    plan = lexical_search.share_sums(queries, 8)
    values = np.arange(24).reshape(8, 3) ** 2
    assert (lexical_search.total(plan, values) == [values[query].sum(0) for query in queries]).all()
    additions = len(plan.pairs) + sum(len(parts) - 1 for parts in plan.parts)
    assert additions < sum(len(query) - 1 for query in queries)
