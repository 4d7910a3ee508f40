from odd_rows import ODD_ROWS
from pyspark.sql import functions as F

from courtline.llm import language
from courtline.llm.language import PhraseModel, identify

# Made-up sentences in three languages.
SENTENCES = {
    "en": "the weather in the north was better than they thought and the ship came home",
    "de": "das wetter im norden war besser als gedacht und das schiff kam nach hause",
    "es": "el tiempo en el norte era mejor de lo que pensaban y el barco volvió a casa",
}


def test_phrases_are_the_longest_matches():
    model = PhraseModel({"x": ["abcabd"]})
    # "abca" and "bd" are in the sample, and so are "ca" and "abd".
    for text, phrases in [("abcabd", 1), ("abcabcabd", 2), ("dab", 2), ("zz", 2)]:
        codes = language.letter_codes(tuple(model.alphabet))[language._points(text)]
        ended = model.phrases(codes.reshape(-1, 1))[0, 0]
        # A letter that the sample lacks ends a phrase at once, and the last phrase ends with the text.
        assert ended == phrases + (text == "zz"), text


def test_languages_are_told_apart_and_texts_without_letters_are_undetermined():
    model = PhraseModel({lang: [text] for lang, text in SENTENCES.items()})
    texts = [*(text.upper() for text in SENTENCES.values()), None, "", "12 !?", "the ship " * 50_000]
    names, scores = identify(texts, model)
    assert names == ["en", "de", "es", "und", "und", "und", "en"]
    assert all(0 < s <= 1 for s, name in zip(scores, names) if name != "und")


def test_scripts_with_many_letters_are_told_apart():
    # Made-up texts: each language has 500 letters of its own, and the first also has Latin ones.
    letters = {lang: "".join(map(chr, range(first, first + 500)))
               for lang, first in [("ja", 0x4E00), ("ko", 0xAC00), ("zh", 0x6E00)]}
    model = PhraseModel({lang: [text, SENTENCES["en"] * (lang == "ja")] for lang, text in letters.items()})
    for at in range(0, 500, 50):
        assert identify([text[at:at + 5] for text in letters.values()], model)[0] == ["ja", "ko", "zh"], at


def test_held_out_documents_are_recognised(spark, medium_dir):
    found = language.document_languages(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, rows = found.filter("held_out").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 250 and right > 0.98


def test_without_labels_everything_is_undetermined(spark, make_documents):
    docs = make_documents(ODD_ROWS)
    model = language.learn_languages(docs)
    found = docs.select("doc_id", language.language_of(docs["text"], model, spark)["lang"].alias("lang"))
    assert [r.lang for r in found.collect()] == ["und"] * len(ODD_ROWS)
    assert language.learn_languages(make_documents([])).languages == []
