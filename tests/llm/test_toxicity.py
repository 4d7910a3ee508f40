import random

from odd_rows import ODD_ROWS

from courtline.llm import toxicity
from courtline.llm.toxicity import Lexicon, fold


def test_folding_sees_through_spelling_tricks():
    # Made-up spellings: digits, look-alike letters, accents and signs inside a word.
    plain = fold("idiot")
    for text in ("1D10T", "іdiоt", "ïdîót", "id|ot", "ＩＤＩＯＴ!"):
        assert fold(text) == plain, text
    assert fold("idiot$$$") == plain and fold("") == []


def terms(*words):
    return {f" {fold(word)[0]} " for word in words}


def phrases(*texts):
    return {f" {' '.join(fold(text))} " for text in texts}


def test_exception_phrase_cancels_the_word():
    lexicon = Lexicon(dict.fromkeys(terms("clown"), 3.0), phrases("clown fish"), limit=0.05)
    found = lexicon.automaton()
    assert lexicon.density(fold("what a clown"), found) > 0
    assert lexicon.density(fold("a clown fish swims"), found) == 0
    assert lexicon.density(fold("a clownish day"), found) == 0


def test_two_exceptions_around_a_word_spare_other_words():
    # Made-up lexicon: both phrases surround the same listed word, and another one stands apart.
    lexicon = Lexicon(dict.fromkeys(terms("clown", "moron"), 3.0), phrases("clown fish", "sea clown"), limit=0.05)
    found = lexicon.automaton()
    assert lexicon.density(fold("sea clown fish"), found) == 0
    once = lexicon.density(fold("you moron clown fish now"), found)
    assert once > 0 and lexicon.density(fold("you moron sea clown fish"), found) == once
    assert lexicon.score(once) >= 0.5


def plain_density(lexicon, words):
    """Every term tried at every place of the text."""
    text = f" {' '.join(words)} "
    at = lambda term: [i for i in range(len(text)) if text.startswith(term, i)]
    spared = [(i, i + len(p)) for p in lexicon.exceptions for i in at(p)]
    return sum(weight for term, weight in lexicon.weights.items() for i in at(term)
               if not any(a <= i and i + len(term) <= b for a, b in spared)) / (len(words) + toxicity.SPARE_WORDS)


def test_density_equals_trying_every_term():
    rng = random.Random(8)
    words = ["abcd", "abcdef", "abce", "moro", "fish", "sea"]
    for _ in range(500):
        lexicon = Lexicon({**{f" {rng.choice(words)} ": 2.0}, **{f" {rng.choice(words)[:4]}": 1.5}, " sea ": 1.0},
                          {f" {rng.choice(words)} {rng.choice(words)} " for _ in range(3)})
        text = rng.choices(words, k=rng.randrange(1, 12))
        assert abs(lexicon.density(text, lexicon.automaton()) - plain_density(lexicon, text)) < 1e-12


def test_large_lexicons_stay_whole(spark):
    # Made-up documents: 6000 distinct words that only toxic ones use, in turn.
    word = lambda i: "".join(chr(97 + i // 26 ** k % 26) for k in range(3)) + "q"
    rows = [(" ".join(word(i) for i in range(6000)) + f" n{'x' * n}", 1) for n in range(40)]
    rows += [(f"clean words m{'x' * n}", 0) for n in range(40)]
    weights = toxicity.weigh_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert len(weights) >= len({fold(word(i))[0] for i in range(6000)}) > 5000


def test_held_out_documents_are_judged_as_labelled(spark, medium_dir):
    judged = toxicity.document_toxicity(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id").filter("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in judged.groupBy("toxic", "predicted").count().collect()}
    right = counts.get((0, 0), 0) + counts.get((1, 1), 0)
    assert right / sum(counts.values()) > 0.93 and counts.get((1, 1), 0) > 0


def test_odd_texts_without_labels_score_nothing(spark, make_documents):
    docs = make_documents(ODD_ROWS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    lexicon = toxicity.learn_lexicon(toxicity.labelled_sample(docs, labels))
    assert {r[0] for r in docs.select(toxicity.toxicity(docs["text"], lexicon)).collect()} == {0.0}
