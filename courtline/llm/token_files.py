"""Token ids in files that give access to any token without decoding the others.

A file holds its ids as directly addressable codes.  The first level has the
lowest eight bits of every id and a bitmap that marks the ids with more bits;
the next level has the next eight bits of just those, and so on.  A rank
directory counts the marks before each block of the bitmap, so the place of an
id's next chunk is known at once.

An index in Parquet says in which file and where each document's ids lie.  Only
tasks that succeed add to it, so files left by a lost task are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from courtline.llm.tables import id_and_text, read_table
from courtline.llm.token_ids import share_tokenizer, word_ids
from courtline.session import run_folder

MAGIC = b"TOKENDAC"
RANK_BLOCK = 64      # bytes of the bitmap for each entry of the rank directory
FILE_TOKENS = 1 << 22
END_OF_DOCUMENT = 2

INDEX_FIELDS = [StructField("part", IntegerType()), StructField("file", StringType()),
                StructField("first", LongType()), StructField("n_tokens", LongType())]


def encode_ids(ids: np.ndarray) -> bytes:
    """A file's content: magic, number of levels, then each level's length, chunks, bitmap and ranks."""
    levels = []
    rest = ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        marks = np.bitwise_count(np.pad(bitmap, (0, -len(bitmap) % RANK_BLOCK))).reshape(-1, RANK_BLOCK)
        ranks = np.cumsum(np.r_[0, marks.sum(axis=1, dtype=np.uint64)], dtype="<u8")
        levels.append(b"".join([np.array([len(rest)], "<u8").tobytes(), (rest & 0xFF).astype(np.uint8).tobytes(),
                                bitmap.tobytes(), ranks.tobytes()]))
        rest = rest[more] >> 8
    return b"".join([MAGIC, np.array([len(levels)], "<u8").tobytes(), *levels])


class TokenFile:
    """Ids in an encoded file's content."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        self.levels = []
        at = 16
        for _ in range(int(np.frombuffer(content, "<u8", 1, 8)[0])):
            length = int(np.frombuffer(content, "<u8", 1, at)[0])
            chunks = np.frombuffer(content, np.uint8, length, at + 8)
            bitmap = np.frombuffer(content, np.uint8, -(-length // 8), at + 8 + length)
            at += 8 + length + len(bitmap)
            ranks = np.frombuffer(content, "<u8", -(-len(bitmap) // RANK_BLOCK) + 1, at)
            at += ranks.nbytes
            self.levels.append((chunks, bitmap, ranks))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, place: int) -> int:
        """One id, by one step in each of its levels."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        return int(self.slice(place, place + 1)[0])

    def slice(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; nothing outside is decoded."""
        ids = np.zeros(stop - start, np.uint32)
        marked = np.arange(stop - start)
        for number, (chunks, bitmap, ranks) in enumerate(self.levels):
            ids[marked] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * number)
            bits = np.unpackbits(bitmap[start // 8:-(-stop // 8)], bitorder="little")
            marked = marked[bits[start % 8:start % 8 + stop - start].astype(bool)]
            if not len(marked):
                break
            # Marked ids keep their order, so their next chunks lie side by side.
            start = self._rank(bitmap, ranks, start)
            stop = start + len(marked)
        return ids

    @staticmethod
    def _rank(bitmap: np.ndarray, ranks: np.ndarray, place: int) -> int:
        """Marks before a place: those of whole blocks, of whole bytes, and of the last bits."""
        byte, bit = divmod(place, 8)
        block = byte // RANK_BLOCK
        marks = int(ranks[block]) + int(np.bitwise_count(bitmap[block * RANK_BLOCK:byte]).sum())
        return marks + (int(bitmap[byte]) & ((1 << bit) - 1)).bit_count()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None,
                      end_id: int = END_OF_DOCUMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all documents, in ascending order of document id, into files under ``folder``.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Returns the index: ``doc_id``, ``part`` and ``file`` (both ascending with the
    ids), ``first`` (its first id's place in the file) and ``n_tokens``.
    """
    spark = docs.sparkSession
    content = share_tokenizer(spark, tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    texts = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = StructType([texts.schema["doc_id"], *INDEX_FIELDS])
    columns = to_arrow_schema(schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(content.value)
        part = TaskContext.get().partitionId()
        doc_ids: list = []
        held: list[bytes] = []
        tokens = files = 0

        def written() -> pa.RecordBatch:
            nonlocal tokens, files
            name = f"{part:06d}-{files:06d}-{uuid.uuid4().hex}.ids"
            store, root = _store(folder)
            store.create_dir(root, recursive=True)
            with store.open_output_stream(f"{root}/{name}") as file:
                file.write(encode_ids(np.frombuffer(b"".join(held), "<u4")))
            lengths = np.array([len(ids) // 4 for ids in held])
            values = [doc_ids, [part] * len(held), [name] * len(held), np.cumsum(lengths) - lengths, lengths]
            rows = pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, columns)], schema=columns)
            doc_ids.clear()
            held.clear()
            tokens, files = 0, files + 1
            return rows

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                doc_ids.append(doc_id)
                held.append(encoder.encode(text) + end)
                tokens += len(held[-1]) // 4
                if tokens >= FILE_TOKENS:
                    yield written()
        if held:
            yield written()

    texts.mapInArrow(write, schema).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, given as a path or an address."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """Add each document's ``ids`` (little-endian unsigned 32-bit), read back from the files."""
    schema = StructType([*index.schema.fields, StructField("ids", BinaryType())])
    columns = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        store, root = _store(folder)
        for batch in batches:
            ids = []
            for wanted, first, count in zip(*(batch[c].to_pylist() for c in ("file", "first", "n_tokens"))):
                if wanted != name:
                    with store.open_input_stream(f"{root}/{wanted}") as stream:
                        name, file = wanted, TokenFile(stream.read())
                ids.append(file.slice(first, first + count).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], schema=columns)

    return index.mapInArrow(read, schema)


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids of all documents before each one."""
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return index.join(before, "file").withColumn("start", F.col("before") + F.col("first")).drop("before")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to files, read them back, and tell where each document lies, with a checksum."""
    target = f"{run_folder(spark, 'tokens')}/documents"
    index = write_token_files(read_table(spark, folder, "documents"), target)
    return read_tokens(with_starts(index), target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
