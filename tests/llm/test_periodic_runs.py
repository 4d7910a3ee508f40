import random
from hashlib import sha256

from odd_rows import ODD_ROWS
from pyspark.sql import functions as F

from courtline.llm.periodic_runs import periodic_runs, run_report, runs_of, without_repetition, word_runs


def plain_runs(words, least_repeats=4, least_length=6):
    """Every run, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least_length, least_repeats * period):
                # Periods are tried in ascending order, so a known stretch has a smaller one.
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(rng, letters, length):
    words = [rng.choice(letters) for _ in range(length)]
    for _ in range(rng.randrange(3)):
        at, period = rng.randrange(len(words) + 1), rng.randrange(1, 6)
        words[at:at] = (words[at:at + period] or ["x"]) * rng.randrange(2, 8)
    return words


def test_runs_match_trying_every_period():
    rng = random.Random(3)
    for trial in range(1500):
        words = random_words(rng, "ab" if trial % 2 else "abcdefgh", rng.randrange(0, 40))
        for repeats, length in ((4, 6), (2, 2), (3, 5)):
            assert [tuple(r) for r in word_runs(words, repeats, length).tolist()] == plain_runs(words, repeats, length), words


def test_trees_alone_find_all_squares():
    rng = random.Random(4)
    for _ in range(300):
        numbers = [rng.randrange(1, 3) for _ in range(rng.randrange(1, 60))]
        assert [tuple(r) for r in runs_of(numbers, 2, 2).tolist()] == plain_runs(numbers, 2, 2)


def test_one_period_of_each_run_stays():
    words = "x a b a b a b a b y".split()
    assert word_runs(words).tolist() == [[1, 8, 2]]
    assert without_repetition(words, word_runs(words)) == "x a b y".split()


def test_odd_texts(make_documents):
    rows = [*ODD_ROWS, (4, "one two three four five"), (9, "a\x0bb\u00a0c\x1fd a\rb\u00a0c\x1fd a b\u00a0c\x1fd a\nb\u00a0c\x1fd")]
    got = make_documents(rows).select("doc_id", periodic_runs(F.col("text")).alias("r")).select("doc_id", "r.*").collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r for r in got}
    assert found[1].runs == found[2].runs == found[3].runs == [] and found[1].collapsed == found[3].collapsed == ""
    assert [tuple(r) for r in found[7].runs] == [(0, 60_000, 1)] and found[7].collapsed == "word"
    assert [tuple(r) for r in found[9].runs] == [(0, 8, 2)] and found[9].collapsed == "a b\u00a0c\x1fd"


def test_report(make_documents):
    # Two runs of equal strength: the first one counts.
    text = "a a a a a a b " + "c d " * 6 + "e"
    row, empty = run_report(make_documents([(1, text), (2, None)])).orderBy("doc_id").collect()
    assert tuple(row)[1:6] == (2, 0, 6, 1, 6000)
    assert row.runs_sha256 == sha256(b"0,6,1\n7,12,2\n").hexdigest()
    assert row.collapsed_sha256 == sha256(b"a b c d e").hexdigest()
    assert tuple(empty) == (2, 0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())
    assert run_report(make_documents([])).count() == 0
