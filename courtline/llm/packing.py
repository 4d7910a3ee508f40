"""Packing tokenized documents into training windows by multiway differencing.

A document longer than a window first fills whole windows.  What is left of
each document is packed together with the rest of its group: every piece starts
as a partial partition of the group's windows that has one filled window, and
the two partitions with the largest imbalance are merged again and again, the
fullest windows of one with the emptiest of the other, until one partition is
left (Karmarkar and Karp).  Its windows are nearly equal.  If one is over
capacity, the group gets another window.

Groups are bounded and form as documents stream through a task, so packing
needs no shuffle and little memory, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from courtline.llm.tables import id_and_text, read_table
from courtline.llm.token_ids import share_tokenizer, word_ids

WINDOW_TOKENS = 1024
END_OF_DOCUMENT = 0
GROUP_WINDOWS = 128    # windows packed together
PIECES_PER_WINDOW = 4  # leftovers are cut to at most a window's share of this
TOKEN_BYTES = 4

ROWS_AT_ONCE = 4096

PIECE_FIELDS = [StructField("start", LongType()), StructField("ids", BinaryType()),
                StructField("doc_tokens", LongType()), StructField("sequence_id", LongType()),
                StructField("offset", LongType())]


@dataclass
class Piece:
    """A run of one document's ids."""

    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def tokens(self) -> int:
        return len(self.ids) // TOKEN_BYTES


def difference(sizes: list[int], windows: int) -> np.ndarray:
    """Assign each size to one of ``windows`` with nearly equal sums; returns their window numbers."""
    sums = []   # of each partial partition: window sums, smallest first and counted from the smallest
    parts = []  # its size, or the two partitions it came from and where their windows went
    heap = []
    for number, size in enumerate(sizes):
        sums.append(np.r_[np.zeros(windows - 1, np.int64), size])
        parts.append(number)
        heap.append((-size, number))
    heapq.heapify(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        merged = sums[one] + sums[other][::-1]
        order = np.argsort(merged, kind="stable")
        merged = merged[order]
        sums[one] = sums[other] = None
        heapq.heappush(heap, (int(merged[0] - merged[-1]), len(sums)))
        sums.append(merged - merged[0])
        parts.append((one, other, order))
    window_of = np.zeros(len(sizes), np.int64)
    placed = [(heap[0][1], np.arange(windows))]
    while placed:
        number, places = placed.pop()
        if isinstance(parts[number], int):
            window_of[parts[number]] = places[-1]
            continue
        one, other, order = parts[number]
        # Window i of the merge held window order[i] of one and its mirror image of the other.
        back = np.empty(windows, np.int64)
        back[order] = places
        placed += [(one, back), (other, back[::-1])]
    return window_of


def pack_group(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Distribute pieces over as few near-equal windows as hold them."""
    sizes = [piece.tokens for piece in pieces]
    windows = -(-sum(sizes) // capacity)
    while True:
        window_of = difference(sizes, windows)
        if np.bincount(window_of, sizes, windows).max() <= capacity:
            break
        windows += 1
    packed: list[list[Piece]] = [[] for _ in range(windows)]
    for piece, window in zip(pieces, window_of):
        packed[window].append(piece)
    return [window for window in packed if window]


def cut(doc_id: object, ids: bytes, capacity: int) -> tuple[list[Piece], list[Piece]]:
    """Whole windows of a document, and the pieces of what is left, of even length."""
    tokens = len(ids) // TOKEN_BYTES
    whole = tokens // capacity * capacity
    left = tokens - whole
    count = -(-left * PIECES_PER_WINDOW // capacity)
    bounds = [*range(0, whole, capacity), *(whole + left * i // count for i in range(count)), tokens]
    pieces = [Piece(doc_id, a, ids[a * TOKEN_BYTES:b * TOKEN_BYTES], tokens)
              for a, b in zip(bounds, bounds[1:])]
    return pieces[:whole // capacity], pieces[whole // capacity:]


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = WINDOW_TOKENS,
                   end_id: int = END_OF_DOCUMENT, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before
    the piece), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (ids of
    the whole document with its end id), ``sequence_id`` and ``offset`` there.
    Every document ends with ``end_id``; a null or empty text is that id alone.
    Repeated rows are packed as often as they come.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    content = share_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    texts = id_and_text(docs, id_col, text_col)
    schema = StructType([texts.schema["doc_id"], *PIECE_FIELDS])
    columns = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(content.value)
        # Sequences of different tasks never share a number.
        next_sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        group: list[Piece] = []
        waiting = 0

        def place(windows: list[list[Piece]]) -> None:
            nonlocal next_sequence
            for window in windows:
                offset = 0
                for piece in window:
                    rows.append((piece.doc_id, piece.start, piece.ids, piece.doc_tokens, next_sequence, offset))
                    offset += piece.tokens
                next_sequence += 1

        def taken() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*rows), columns)], schema=columns)
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                whole, left = cut(doc_id, encoder.encode(text) + end, capacity)
                place([[piece] for piece in whole])
                group += left
                waiting += sum(piece.tokens for piece in left)
                if waiting >= GROUP_WINDOWS * capacity:
                    place(pack_group(group, capacity))
                    group, waiting = [], 0
                if len(rows) >= ROWS_AT_ONCE:
                    yield taken()
        if group:
            place(pack_group(group, capacity))
        if rows:
            yield taken()

    return texts.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in windows of 1024 tokens, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / TOKEN_BYTES).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
