import math
import random
import re
from collections import Counter

import pytest
from odd_rows import ODD_ROWS

from courtline.llm import ranked_search
from courtline.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain_ranking(docs, items, best=20):
    """Score every document for every item."""
    counted = [(i, Counter(t), len(t)) for i, text in docs if (t := terms(text))]
    total, length = len(counted), sum(n for _, _, n in counted)
    held = Counter(term for _, counts, _ in counted for term in counts)
    found = []
    for item, text in items:
        scores = []
        for doc, counts, n in counted:
            m = 100 - 25 + 25 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts)
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found)


def made_up_texts(seed, count, most):
    rng = random.Random(seed)
    words = [f"w{int(40 * rng.random() ** 3)}" for _ in range(2000)] + ["É1x", "ÉTÉ", "A-b", "the.The"]
    return [" ".join(rng.choice(words) for _ in range(rng.randrange(1, most))) for _ in range(count)]


@pytest.mark.parametrize("query_bytes", [ranked_search.QUERY_BYTES, 600])
def test_ranking_matches_scoring_everything(spark, make_documents, monkeypatch, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    docs = [*ODD_ROWS, *enumerate(made_up_texts(1, 700, 60), 100)]
    docs += [(5000 + i, docs[20 + i % 3][1]) for i in range(50)]     # copies, which tie
    items = [*enumerate(made_up_texts(2, 12, 120)), (50, "five WORD five"), (51, "unheard"), (52, ""), (53, None)]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(tuple(r) for r in search(make_documents(docs), table).collect())
    assert got == plain_ranking(docs, items)


def test_repeated_rows_and_null_ids(spark, make_documents):
    docs = [(None, "red fox"), (1, "red fox"), (1, "red fox"), (2, "blue"), (3, "green"), (4, "white"), (5, "grey")]
    items = spark.createDataFrame([(7, "fox"), (7, "fox"), (7, "red"), (None, "blue")], "item_id long, text string")
    got = search(make_documents(docs), items).collect()
    assert {(r.item_id, r.rank, r.doc_id) for r in got} == {(7, 1, 1), (7, 2, 1), (7, 3, None), (None, 1, 2)}


def test_empty_tables(spark, make_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search(make_documents([]), some).count() == search(make_documents(ODD_ROWS), none).count() == 0
    assert search(make_documents([(1, None)]), some).count() == 0
