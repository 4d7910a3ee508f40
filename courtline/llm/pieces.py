"""SentencePiece encoding and decoding with a unigram model.

The pieces of a model lie in a double-array trie over their letters.  For every
word, Viterbi's method finds the pieces with the highest total log score; a
character that no piece covers is written as its bytes.  A space is a marker in
front of the next word, so decoding joins the pieces, turns markers into spaces
and drops the one in front of the text.  Every text comes back exactly.

No piece crosses from one word into the next, so words are encoded one by one
and remembered.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from courtline.llm.tables import id_and_text, read_table

MARKER = "▁"
FREE, ROOT = -1, -2      # checks of an unused slot and of the root, which no state leads to
UNKNOWN_PENALTY = 10.0   # an uncovered character scores so much less than the worst piece
KNOWN_WORDS = 500_000    # kept per worker; beyond that the memory starts anew
LONGEST_KNOWN = 64       # characters of a word worth remembering
# A word with the spaces before it; a marker that stands in the text itself is no space.
WORD = re.compile(" +[^ ]*")


def default_model() -> str:
    """Path of the piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class PieceModel:
    """Pieces with their ids and scores, and the ids of the 256 single bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    unknown: float

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file.

        Models made by merging have ranks instead of log scores.  The frequency of
        words and word parts falls about as one over their rank, so a rank's
        logarithm stands in for its score.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        scores = {i: model.get_score(i) for i in ids
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        if all(score == int(score) for score in scores.values()):
            total = math.log(sum(1 / (1 - score) for score in scores.values()))
            scores = {i: -math.log(1 - score) - total for i, score in scores.items()}
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(model.is_byte(i) for i in byte_ids):
            raise ValueError(f"{path} has no pieces for single bytes")
        pieces = {model.id_to_piece(i): (i, score) for i, score in scores.items()}
        crossing = re.compile(f"[^{MARKER}]{MARKER}")
        if any(crossing.search(piece) for piece in pieces):
            raise ValueError(f"{path} has pieces that cross from one word into the next")
        return cls(pieces, byte_ids, min(scores.values()) - UNKNOWN_PENALTY)


class DoubleArrayTrie:
    """From state ``s``, code ``c`` leads to ``base[s] + c`` if that slot's ``check`` is ``s``."""

    def __init__(self, keys: list[Sequence[int]]):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for number, key in enumerate(keys):
            node = 0
            for code in key:
                if code not in children[node]:
                    children[node][code] = len(children)
                    children.append({})
                node = children[node][code]
            ends[node] = number
        width = 1 + max((code for key in keys for code in key), default=0)
        self.base, self.check, self.value = [0], [ROOT], [-1]
        slot_of = {0: 0}
        # Where the search for room begins, for each number of children: what was too
        # full for one node is too full for the next of its kind.
        room = [1] * (width + 1)
        for node, below in enumerate(children):  # parents come before their children
            slot = slot_of.pop(node)
            self.value[slot] = ends.get(node, -1)
            if not below:
                continue
            first, start = min(below), room[len(below)]
            while True:
                base = start - first
                self._grow(base + width)
                if base >= 0 and all(self.check[base + code] == FREE for code in below):
                    break
                start += 1
            room[len(below)] = start
            self.base[slot] = base
            for code, child in below.items():
                self.check[base + code] = slot
                slot_of[child] = base + code

    def _grow(self, size: int) -> None:
        more = size - len(self.base)
        if more > 0:
            self.base += [0] * more
            self.check += [FREE] * more
            self.value += [-1] * more


def joints(pieces: list[str]) -> re.Pattern:
    """Where no piece can cross: around line breaks, and between a letter and a mark.

    Only what holds for the model's pieces counts.  Cutting there changes nothing
    about the best pieces, as scores add up.
    """
    text = "\0".join(pieces)
    marks = "".join(mark for mark in ".,;:!?" if not re.search(rf"[^\W\d_]{re.escape(mark)}", text))
    places = [rf"(?<=[^\W\d_])(?=[{re.escape(marks)}])"] if marks else []
    places += [r"(?<=\n)(?=[^\n])", r"(?<=[^\n ])(?=\n)"] if "\n" not in text else []
    return re.compile("|".join(places) or r"(?!)")


class PieceEncoder:
    """Encodes and decodes texts; ids are little-endian unsigned 32-bit."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.ids = [i for i, _ in model.pieces.values()]
        self.scores = [score for _, score in model.pieces.values()]
        # Letters of the pieces have codes from 1 on; no piece has the code 0 of all others.
        self.codes = {c: i for i, c in enumerate(sorted({c for piece in model.pieces for c in piece}), 1)}
        self.trie = DoubleArrayTrie([[self.codes[c] for c in piece] for piece in model.pieces])
        # In a text a space is the marker, and a marker is a letter that no piece covers.
        self.codes[" "] = self.codes.pop(MARKER)
        self.known: dict[str, bytes] = {}
        self.joints = joints(list(model.pieces))
        self.spelled = {i: piece.replace(MARKER, " ").encode() for piece, (i, _) in model.pieces.items()}
        self.spelled |= {i: bytes([byte]) for byte, i in enumerate(model.byte_ids)}

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        ids = []
        for word in WORD.findall(f" {text}"):
            found = self.known.get(word)
            if found is None:
                found = b"".join(map(self._part, self.joints.split(word)))
                if len(word) <= LONGEST_KNOWN:
                    self.known[word] = found
            ids.append(found)
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        return b"".join(ids)

    def _part(self, part: str) -> bytes:
        """Ids of a word's part between two joints; the same parts occur in many words."""
        found = self.known.get(part)
        if found is None:
            found = array("I", self.best_pieces(part)).tobytes()
            if len(part) <= LONGEST_KNOWN:
                self.known[part] = found
        return found

    def best_pieces(self, word: str) -> list[int]:
        """Ids of the pieces with the highest total score for a word with its spaces."""
        codes = [self.codes.get(c, 0) for c in word]
        size = len(codes)
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        best = [0.0] + [-math.inf] * size
        came = [(0, -1)] * (size + 1)  # where the last piece starts, and which it is
        for start in range(size):
            so_far = best[start]
            # A letter may stand alone as its bytes; a piece for it scores better.
            if so_far + self.model.unknown > best[start + 1]:
                best[start + 1] = so_far + self.model.unknown
                came[start + 1] = start, -1
            state = 0
            for end in range(start, size):
                following = base[state] + codes[end]
                if check[following] != state:
                    break
                state = following
                piece = value[state]
                if piece >= 0 and so_far + scores[piece] > best[end + 1]:
                    best[end + 1] = so_far + scores[piece]
                    came[end + 1] = start, piece
        ids: list[int] = []
        end = size
        while end:
            start, piece = came[end]
            if piece >= 0:
                ids.append(self.ids[piece])
            else:
                ids += [self.model.byte_ids[byte] for byte in reversed(word[start].encode("utf-8", "replace"))]
            end = start
        return ids[::-1]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids."""
        spelled = self.spelled
        return b"".join([spelled[i] for i in memoryview(ids).cast("I")])[1:].decode("utf-8", "replace")


def piece_columns(spark: SparkSession, path: str | None = None):
    """Functions that encode a text column and decode a column of ids.

    Encoding gives a struct of the ``ids`` and whether they ``restore`` the text.
    """
    # Each worker keeps its copy, and with it the words it has met.
    shared = spark.sparkContext.broadcast(PieceEncoder(PieceModel.load(path or default_model())))

    @F.pandas_udf(StructType([StructField("ids", BinaryType()), StructField("restore", BooleanType())]))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = shared.value
        for texts in batches:
            ids = texts.map(encoder.encode)
            restore = [encoder.decode(found) == text for found, text in zip(ids, texts)]
            yield pd.DataFrame({"ids": ids, "restore": np.array(restore, bool)})

    @F.pandas_udf(StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared.value
        for ids in batches:
            yield ids.map(encoder.decode)

    return encode, decode


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to pieces and decode them again.

    Returns for each document the number of pieces, a checksum of their ids, and
    whether decoding gives the text back.  A null or empty text has no pieces.
    """
    encode, _ = piece_columns(spark)
    coded = id_and_text(read_table(spark, folder, "documents")).select("doc_id", encode("text").alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_pieces"),
                        F.crc32("coded.ids").alias("ids_crc32"), F.col("coded.restore").alias("same_text"))
