"""Language identification by cross-parsing entropy.

For each language, a suffix automaton of a bounded sample of labelled text
recognises every substring of that sample.  A text is then parsed, from left to
right, into the longest phrases that occur in the sample; text in the sample's
language needs few, long phrases.  The language with the fewest phrases wins.

The sample is the only part with a fixed size.  Every text is parsed whole, in
lanes of fixed length that run side by side through the automata.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import read_table

SAMPLE_DOCUMENTS = 200   # labelled documents per language
EXCERPT_CHARS = 160      # taken from the middle of each
COMMON_LETTERS = 60      # most frequent letters of the samples, looked up fastest
LANE_CHARS = 512
CHARS_AT_ONCE = 1 << 21  # parsed together

UNDETERMINED = "und"
GAP, OTHER_LETTER, PAD, FIRST_LETTER = 0, 1, 2, 3
MISSING, ROOT = 0, 1


def labelled_excerpts(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, list[str]]:
    """A bounded sample of labelled text: excerpts per language, at most ``sample_documents`` each.

    Rows without language, id or text are left out.  Which documents are taken
    depends on a hash of their ids, and the share taken on a count of all rows.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    totals = dict(known.groupBy("lang").count().collect())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    # A third more than needed, as the draw varies; the smallest draws are kept below.
    limits = F.create_map(*(F.lit(x) for lang, n in totals.items()
                            for x in (lang, int((1 << 40) * min(1.0, 1.34 * sample_documents / n))))) \
        if totals else F.lit(None)
    if not totals:
        return {}
    middle = F.greatest(F.lit(1), ((F.length("text") - EXCERPT_CHARS) / 2).cast("int"))
    rows = (known.filter((draw <= limits[F.col("lang")]) & F.col("text").isNotNull())
                 .select("lang", draw.alias("draw"),
                         F.substring(F.col("text"), middle, F.lit(EXCERPT_CHARS)).alias("excerpt"))
                 .collect())
    excerpts: dict[str, list[str]] = {}
    for lang, _, excerpt in sorted(rows):
        if len(excerpts.setdefault(lang, [])) < sample_documents:
            excerpts[lang].append(excerpt)
    return excerpts


class PhraseModel:
    """Suffix automata of several languages over all letters of their samples.

    ``tables[l][state, code]`` is the next state, or ``MISSING`` where the
    sample has no such continuation.  Codes beyond the table's width belong to
    rarer letters, as in scripts with thousands of them; ``rare[l]`` has the
    sorted keys of their steps, ``state * len(codes) + code``, and the next states.
    """

    def __init__(self, excerpts: dict[str, list[str]]):
        self.languages = sorted(excerpts)
        letters = Counter(c for texts in excerpts.values() for t in texts for c in t.lower() if c.isalpha())
        self.alphabet = [c for c, _ in sorted(letters.items(), key=lambda x: (-x[1], x[0]))]
        self.codes = FIRST_LETTER + len(self.alphabet)
        automata = [self._automaton(excerpts[lang]) for lang in self.languages]
        self.tables = [table for table, _ in automata]
        self.rare = [rare for _, rare in automata]

    def _automaton(self, texts: list[str]) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        codes = letter_codes(tuple(self.alphabet))
        separator = self.codes  # never in a parsed text
        steps: list[dict[int, int]] = [{}, {}]
        suffix, length, last = [MISSING, MISSING], [0, 0], ROOT
        for text in texts:
            for code in [*_squeeze(codes[_points(text)]).tolist(), separator]:
                new = len(steps)
                steps.append({})
                suffix.append(ROOT)
                length.append(length[last] + 1)
                at, last = last, new
                while at != MISSING and code not in steps[at]:
                    steps[at][code] = new
                    at = suffix[at]
                if at == MISSING:
                    continue
                target = steps[at][code]
                if length[target] != length[at] + 1:
                    copy = len(steps)
                    steps.append(dict(steps[target]))
                    suffix.append(suffix[target])
                    length.append(length[at] + 1)
                    suffix[target] = copy
                    while at != MISSING and steps[at].get(code) == target:
                        steps[at][code] = copy
                        at = suffix[at]
                    target = copy
                suffix[new] = target
        width = min(self.codes, FIRST_LETTER + COMMON_LETTERS)
        table = np.zeros((len(steps), width), np.int32)
        rare = []
        for state, row in enumerate(steps):
            for code, target in row.items():
                if code < width:
                    table[state, code] = target
                elif code != separator:
                    rare.append((state * self.codes + code, target))
        table[:, OTHER_LETTER] = MISSING
        table[:, PAD] = np.arange(len(steps))
        keys, targets = np.array(sorted(rare), np.int64).reshape(-1, 2).T
        return table, (keys.copy(), targets.astype(np.int32))

    def _rare_steps(self, number: int, states: np.ndarray | int, codes: np.ndarray) -> np.ndarray:
        """Next states for codes beyond the table's width."""
        keys, targets = self.rare[number]
        if not len(keys):
            return np.full(len(codes), MISSING, np.int32)
        wanted = np.asarray(states, np.int64) * self.codes + codes
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, targets[at], MISSING)

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Phrases that each lane (a column of codes) needs in each language."""
        counts = np.zeros((len(self.languages), lanes.shape[1]), np.int32)
        width = min(self.codes, FIRST_LETTER + COMMON_LETTERS)
        rare_lanes = [np.flatnonzero(codes >= width) for codes in lanes]
        for number, table in enumerate(self.tables):
            flat = table.ravel()
            start = np.r_[table[ROOT], self._rare_steps(number, ROOT, np.arange(width, self.codes))]
            start = np.where(start == MISSING, ROOT, start).astype(np.int32)
            state = np.full(lanes.shape[1], ROOT, np.int32)
            for codes, rare in zip(lanes, rare_lanes):
                if len(rare):
                    reached = flat[state * width + np.minimum(codes, width - 1)]
                    reached[rare] = self._rare_steps(number, state[rare], codes[rare])
                else:
                    reached = flat[state * width + codes]
                ended = reached == MISSING
                counts[number] += ended
                state = np.where(ended, start[codes], reached)
            counts[number] += 1
        return counts


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


@lru_cache(maxsize=2)
def letter_codes(alphabet: tuple[str, ...]) -> np.ndarray:
    """Code of every code point: a letter's place in the alphabet, another letter, or a gap."""
    place = {c: FIRST_LETTER + i for i, c in enumerate(alphabet)}
    return np.fromiter((place.get(chr(p).lower(), OTHER_LETTER) if chr(p).isalpha() else GAP
                        for p in range(sys.maxunicode + 1)), np.int32, sys.maxunicode + 1)


def _squeeze(codes: np.ndarray) -> np.ndarray:
    """One gap for each run of gaps."""
    return codes[(codes != GAP) | (np.r_[OTHER_LETTER, codes[:-1]] != GAP)] if len(codes) else codes


def identify(texts: list[str | None], model: PhraseModel) -> tuple[list[str], list[float]]:
    """Language and score of each text; ``und`` and 0 where a text has no letter."""
    codes_of = letter_codes(tuple(model.alphabet))
    coded = [_squeeze(codes_of[_points(t)]) if t else np.zeros(0, np.int32) for t in texts]
    lengths = np.array([len(c) for c in coded])
    counts = np.zeros((len(model.languages), len(texts)), np.int64)
    lanes_of = -(-lengths // LANE_CHARS)
    owner = np.repeat(np.arange(len(texts)), lanes_of)
    if len(owner) and model.languages:
        every = np.full(len(owner) * LANE_CHARS, PAD, np.int32)
        first = np.concatenate([[0], np.cumsum(lanes_of)[:-1]]) * LANE_CHARS
        for at, codes in zip(first, coded):
            every[at:at + len(codes)] = codes
        lanes = np.ascontiguousarray(every.reshape(-1, LANE_CHARS).T)
        for number, row in enumerate(model.phrases(lanes)):
            counts[number] = np.bincount(owner, row, len(texts))
    names, scores = [], []
    for number, codes in enumerate(coded):
        if not model.languages or not (codes != GAP).any():
            names.append(UNDETERMINED)
            scores.append(0.0)
            continue
        # A phrase is a reference into the sample, so each one more costs log(sample size).
        needed = counts[:, number]
        best = int(needed.argmin())
        cost = math.log(LANE_CHARS) * (needed - needed[best])
        names.append(model.languages[best])
        scores.append(float(1 / np.exp(-cost).sum()))
    return names, scores


def language_of(text: Column, model: PhraseModel, spark: SparkSession) -> Column:
    """Struct column ``lang`` and ``score`` for a text column; the model is sent to each executor once.

    A null text or one without letters is ``und`` with score 0.  Where languages
    need equally many phrases, the first by name wins.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found: list[tuple[list[str], list[float]]] = []
            for part in _portions(texts):
                found.append(identify(part, shared.value))
            yield pd.DataFrame({"lang": [x for names, _ in found for x in names],
                                "score": np.array([x for _, scores in found for x in scores], float)})

    return predict(text)


def _portions(texts: pd.Series) -> Iterator[list[str | None]]:
    """Consecutive texts of about ``CHARS_AT_ONCE`` characters together."""
    part: list[str | None] = []
    size = 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= CHARS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def learn_languages(labelled: DataFrame) -> PhraseModel:
    """Learn from documents with ``doc_id``, ``text`` and ``lang``; without any, every text is ``und``."""
    return PhraseModel(labelled_excerpts(labelled))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the two thirds of them that are not held out.

    A document is held out if the CRC-32 of its id is 1 modulo 3.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    model = learn_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_of(docs["text"], model, spark).alias("language"))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))
