"""Token ids of whole texts, with each distinct word encoded once per worker.

Byte-level BPE tokenizers first cut a text into words that carry their leading
space, and encode each word by itself.  Texts repeat their words, so the ids of
a word are looked up after its first use.  The tokenizer still makes all ids.
"""

from __future__ import annotations

import os
import re
from array import array
from hashlib import sha256
from operator import attrgetter

from pyspark.broadcast import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

KNOWN_WORDS = 800_000   # kept per worker; frequent words come early, so later ones are not kept
MISSED_WORDS = 4_000_000    # after so many words that were not known, the memory starts anew
LONGEST_KNOWN = 64      # characters of a word worth remembering

TOKEN_ID = attrgetter("id")
WHITE_SPACE = re.compile(r"\s")
BEFORE_SPACED_WORD = re.compile(r"(?<=\S)(?= \S)")
# Letters, then punctuation or other signs if any: the tokenizer cuts between them and nowhere else.
WORD_AND_MARKS = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]{0,4})")


def default_tokenizer() -> str:
    """Path of the byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a tokenizer file's content to the executors, which need not have the file."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for letters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 256 + place for place, byte in enumerate(others)}


class UnevenSpace(ValueError):
    """White space that the tokenizer may join with its neighbours."""


class WordIds(dict):
    """Encodes texts to little-endian unsigned 32-bit ids.

    Holds the ids of words by what stands between two spaces; each word includes
    the space before it.  A line break belongs to the word after it, which then
    has no space.  A missing word is encoded when it is first looked up.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.missed = 0
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        self.byte_letters = byte_letters()
        self.space = chr(self.byte_letters[ord(" ")])
        self.marks: dict[str, bytes] = {"": b""}
        self.line_break = self._ids_of("\n")

    def encode(self, text: str) -> bytes:
        if self.missed > MISSED_WORDS:
            self.clear()
            self.marks = {"": b""}
            self.missed = 0
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            if WHITE_SPACE.search(first):
                raise UnevenSpace
            return self._ids_of(first) + b"".join(map(self.__getitem__, words))
        except UnevenSpace:
            return b"".join(map(self._ids_of, BEFORE_SPACED_WORD.split(text)))

    def _ids_of(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merged(self, letters: str, before: str = "") -> bytes:
        """Ids of a run of letters, which needs no cutting, only the alphabet of bytes and the merges."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.byte_letters)
        return array("I", map(TOKEN_ID, self.merge(before + letters))).tobytes()

    def __missing__(self, word: str) -> bytes:
        found = WORD_AND_MARKS.fullmatch(word)
        if found is None:
            own = word[1:] if word.startswith("\n") else word
            if not own or WHITE_SPACE.search(own):
                raise UnevenSpace
            ids = self._ids_of(word if own is not word else f" {word}")
        else:
            line_break, letters, marks = found.groups()
            if marks not in self.marks:
                self.marks[marks] = self._ids_of(marks)
            if line_break:
                ids = self.line_break + self._merged(letters) + self.marks[marks]
            else:
                # Most new words are rare, so one with marks takes no second place for its letters alone.
                ids = (self.get(letters) or self._merged(letters, self.space)) + self.marks[marks]
        self.missed += 1
        if len(self) < KNOWN_WORDS and len(word) <= LONGEST_KNOWN:
            self[word] = ids
        return ids


_encoders: dict[bytes, WordIds] = {}


def word_ids(tokenizer_json: str) -> WordIds:
    """This worker's encoder for a tokenizer, kept between tasks."""
    digest = sha256(tokenizer_json.encode()).digest()
    if digest not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        _encoders.clear()
        _encoders[digest] = WordIds(Tokenizer.from_str(tokenizer_json))
    return _encoders[digest]
