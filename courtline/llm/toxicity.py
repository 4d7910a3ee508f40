"""Toxicity scores from a weighted lexicon, matched whatever the spelling tricks.

Texts are folded first: look-alike letters, accents and digits that stand for
letters become plain letters, everything else a space.  The lexicon holds words
and word stems that labelled toxic documents use far more often than clean
ones, each weighted by its log-odds.  An Aho-Corasick automaton finds all of
them in one pass; a phrase in which clean documents use a listed word is an
exception and cancels that word.  The weights found, divided by the length of
the text, give the score.  An exception holds for the listed words inside the
phrase, each of which it cancels once, whether as a word or by its stem.

The lexicon is learned from a sample of labelled documents of bounded size.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import read_table
from courtline.session import shared_root

TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 3000  # labelled documents to learn from, at most
STEM_CHARS = range(4, 9)
LEAST_EVIDENCE = 2.0   # lower bound of a term's log-odds
STEM_GAIN = 1.5        # a stem replaces its words if it is in so many times more toxic documents
LEAST_CLEAN_USES = 3   # clean documents with a phrase that make it an exception
SPARE_WORDS = 20       # added to a text's length, so that one word in a short text is not everything

# Cyrillic and Greek letters that look like Latin ones, and digits that stand for letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k",
    "м": "m", "н": "h", "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v",
    "ԝ": "w", "х": "x", "α": "a", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
}
ONE_FOR_BOTH = {"l": "i"}  # 1 and | stand for either letter, so both letters count as one
SIGN_IN_WORD = re.compile(r"(?<=[^\W_])[@$|](?=[^\W_])")
SIGNS = {"@": "a", "$": "s", "|": "i"}


class _Folding(dict):
    """Replacement of a code point: a plain letter or a space; worked out when it first occurs."""

    def __missing__(self, point: int) -> str:
        char = chr(point)
        if unicodedata.combining(char):
            plain = ""  # the word holds together without its accents
        else:
            plain = unicodedata.normalize("NFKD", char)[:1].lower() if char.isalnum() else " "
            plain = LOOK_ALIKES.get(char.lower(), LOOK_ALIKES.get(plain, plain))
        self[point] = ONE_FOR_BOTH.get(plain, plain)
        return self[point]


FOLDING = _Folding()


def fold(text: str) -> list[str]:
    """Words of a text in plain letters."""
    if "@" in text or "$" in text or "|" in text:
        text = SIGN_IN_WORD.sub(lambda m: SIGNS[m[0]], text)
    return text.translate(FOLDING).split()


@dataclass
class Lexicon:
    """Terms with weights (`` word `` or `` stem``), exception phrases, and the limit of the density."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    limit: float = 1.0

    def automaton(self) -> ahocorasick.Automaton | None:
        """Finds terms and phrases; each has its weight, or None and its length for a phrase."""
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(phrase, (None, len(phrase)))
        for term, weight in self.weights.items():
            found.add_word(term, (weight, len(term)))
        if not len(found):
            return None
        found.make_automaton()
        return found

    def density(self, words: list[str], automaton: ahocorasick.Automaton | None) -> float:
        """Weights found outside exceptions, for each word of the text."""
        if not words or automaton is None:
            return 0.0
        found = list(automaton.iter(f" {' '.join(words)} "))
        total = sum(weight for _, (weight, _) in found if weight)
        if total and self.exceptions:
            excepted = [(end - length, end) for end, (weight, length) in found if weight is None]
            if excepted:
                total = sum(weight for end, (weight, length) in found
                            if weight and not any(a <= end - length and end <= b for a, b in excepted))
        return total / (len(words) + SPARE_WORDS)

    def score(self, density: float) -> float:
        return density / (density + self.limit)


def _terms(words: set[str]) -> set[str]:
    """Each word as a whole, and its stems."""
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_CHARS if len(w) > n}


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.text, batch.toxic):
            counts[toxic].update(_terms(set(fold(text))))
        terms = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"term": terms, "toxic": [counts[1][t] for t in terms],
                            "clean": [counts[0][t] for t in terms]})


def weigh_terms(sample: DataFrame) -> dict[str, float]:
    """Terms that toxic documents use more often, with log-odds that hold up against chance."""
    totals = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}
    in_toxic, in_clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    weight = F.log(in_toxic / (toxic + 1)) - F.log(in_clean / (clean + 1))
    rows = (sample.mapInPandas(_count_terms, "term string, toxic long, clean long")
                  .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                  .withColumn("weight", weight)
                  .filter(weight - 1.64 * F.sqrt(1 / in_toxic + 1 / in_clean) >= LEAST_EVIDENCE).collect())
    support = {r.term: r.toxic for r in rows}
    best_word: dict[str, int] = {}
    for term, count in support.items():
        if term.endswith(" "):
            for n in STEM_CHARS:
                stem = term[:n + 1]
                best_word[stem] = max(best_word.get(stem, 0), count)
    stems: set[str] = set()
    kept = {}
    for row in sorted(rows, key=lambda r: (r.term.endswith(" "), len(r.term), r.term)):
        if any(row.term[:n + 1] in stems for n in STEM_CHARS if n + 1 < len(row.term)):
            continue  # a shorter stem already covers it
        if not row.term.endswith(" "):
            if row.toxic < STEM_GAIN * best_word.get(row.term, 0):
                continue
            stems.add(row.term)
        kept[row.term] = row.weight
    return kept


def find_exceptions(sample: DataFrame, weights: dict[str, float]) -> set[str]:
    """Two-word phrases around listed words that several clean documents use and no toxic one."""
    def listed(word: str) -> bool:
        return f" {word} " in weights or any(f" {word[:n]}" in weights for n in STEM_CHARS if len(word) >= n)

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, toxic in zip(batch.text, batch.toxic):
                folded = fold(text)
                known = {word for word in set(folded) if listed(word)}
                found += [(f" {a} {b} ", toxic)
                          for a, b in set(zip(folded, folded[1:])) if known and (a in known or b in known)]
            yield pd.DataFrame(found, columns=["phrase", "toxic"])

    rows = (sample.mapInPandas(phrases, "phrase string, toxic int")
                  .groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
                  .filter((F.col("toxic") == 0) & (F.col("n") >= LEAST_CLEAN_USES)).collect())
    return {r.phrase for r in rows}


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Learn terms, exceptions and the dividing density from documents with ``text`` and ``toxic`` (0 or 1).

    Without documents of both classes the lexicon is empty and every score 0.
    """
    shared_root(labelled.sparkSession)
    sample = (labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
                      .distinct().checkpoint())
    lexicon = Lexicon(weigh_terms(sample))
    if not lexicon.weights:
        return lexicon
    lexicon.exceptions = find_exceptions(sample, lexicon.weights)

    def densities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame({"toxic": batch.toxic,
                                "density": [lexicon.density(fold(t), automaton) for t in batch.text]})

    seen = sample.mapInPandas(densities, "toxic int, density double").toPandas().sort_values("density")
    # Errors when everything above a density counts as toxic, for each gap between two densities.
    toxic = seen.toxic.to_numpy()
    errors = np.r_[0, np.cumsum(toxic)] + np.r_[np.cumsum((1 - toxic)[::-1])[::-1], 0]
    density = np.r_[0.0, seen.density.to_numpy(), seen.density.max() + 1e-9]
    gaps = density[1:] > density[:-1]
    best = int(np.where(gaps, errors, len(seen) + 1).argmin())
    lexicon.limit = float(max(1e-9, (density[best] + density[best + 1]) / 2))
    return lexicon


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score column, 0 to 1; 0.5 or more is toxic.  Null and empty texts score 0."""
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.Series([lexicon.score(lexicon.density(fold(t), automaton)) if t else 0.0
                             for t in texts], dtype=float)

    return scores(text)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of a bounded sample of labelled documents, drawn by a hash of their ids from each class."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    totals = dict(known.groupBy("toxic").count().collect())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    share = lambda toxic, most: F.lit(int((1 << 40) * min(1.0, most / max(1, totals.get(toxic, 0)))))
    drawn = known.filter(draw < F.when(F.col("toxic") == 1, share(1, TOXIC_SAMPLE)).otherwise(share(0, CLEAN_SAMPLE)))
    # The sample's size is bounded above, so its ids may be sent to every executor.
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the four fifths that are not held out.

    A document is held out if the CRC-32 of its id is divisible by 5.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    lexicon = learn_lexicon(labelled_sample(docs, read_table(spark, folder, "labels").filter(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(docs["text"], lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
