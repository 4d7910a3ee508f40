"""The best documents for each of a set of queries, by the terms they share.

Documents are reduced once to how often they hold each term of the queries.
Those counts are ranked block by block: bitmaps of the documents that hold a
term put each query's documents into groups that match exactly the same terms.
A group's best possible score follows from its terms alone, so groups are scored
from the highest bound down, and once the next bound is below the last place
that counts, no document left can matter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from courtline.llm.tables import read_table
from courtline.session import run_folder

QUERY_BYTES = 4 << 20    # text of the queries that are ranked together, and so sent to every task
NO_ID = (1 << 63) - 1    # stands for a null id, which comes after all others
SCORED_AT_ONCE = 64      # documents, at least, between two looks at the next bound

_TERM_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))
_FOLD = bytes(b if b in _TERM_BYTES else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased."""
    return text.translate(_FOLD).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per document with any term: its length in terms, and the terms of the vocabulary with their counts."""
    schema = StructType([StructField("doc", LongType()), StructField("n", LongType()),
                         StructField("terms", ArrayType(IntegerType())), StructField("counts", ArrayType(IntegerType()))])
    columns = to_arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"].cast(pa.large_binary()).to_pylist():
                words = terms_of(text or b"")
                lengths.append(len(words))
                found.append(Counter(filter(vocabulary.__contains__, words)))
            offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            terms = pa.array([vocabulary[word] for counts in found for word in counts], pa.int32())
            counts = pa.array([n for counts in found for n in counts.values()], pa.int32())
            rows = pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, terms),
                 pa.ListArray.from_arrays(offsets, counts)], schema=columns)
            yield rows.filter(pa.array(np.array(lengths) > 0))

    return docs.select(docs[id_col].cast("long").alias("doc"), docs[text_col].alias("text")).mapInArrow(count, schema)


@dataclass
class Query:
    """One query's distinct terms with their weights, each multiplied by its repeats in the query."""
    terms: np.ndarray
    weights: np.ndarray


class BestDocuments:
    """The best ``size`` documents seen so far for a query."""

    def __init__(self, size: int):
        self.size = size
        self.docs, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that another document must reach to count."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.size else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.least
        docs, scores = np.r_[self.docs, docs[enough]], np.r_[self.scores, scores[enough]]
        order = np.lexsort((docs, -scores))[:self.size]
        self.docs, self.scores = docs[order], scores[order]


class DocumentBlock:
    """Documents with the worth of each term they hold, and a bitmap of documents for each term."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: int, total: int, words: int):
        self.docs = batch["doc"].fill_null(NO_ID).to_numpy()
        length = 100 - 25 + 25 * batch["n"].to_numpy() * total // words
        counts = batch["counts"].flatten().to_numpy().astype(np.int64)
        terms = batch["terms"].flatten().to_numpy()
        row = np.repeat(np.arange(len(self.docs)), np.diff(batch["terms"].offsets.to_numpy()))
        worth = 1_000_000_000 * counts // (1000 * counts + 12 * length[row])
        order = np.argsort(terms, kind="stable")
        self.rows, self.worth = row[order], worth[order]
        self.starts = np.searchsorted(terms[order], np.arange(vocabulary + 1))

    def of_term(self, term: int) -> slice:
        return slice(self.starts[term], self.starts[term + 1])

    def rank(self, query: Query, best: BestDocuments) -> None:
        """Offer the block's documents to a query's best ones, group by group."""
        held = [(self.of_term(t), w) for t, w in zip(query.terms, query.weights) if self.starts[t] < self.starts[t + 1]]
        if not held:
            return
        present = np.zeros((len(held), len(self.docs)), bool)
        for bit, (at, _) in enumerate(held):
            present[bit, self.rows[at]] = True
        masks = np.ascontiguousarray(np.packbits(present, axis=0).T)
        masks = np.pad(masks, ((0, 0), (0, -masks.shape[1] % 8))).view(np.uint64)
        order = np.lexsort(masks.T)
        new = np.r_[True, (np.diff(masks[order].view(np.int64), axis=0) != 0).any(axis=1)]
        group_starts = np.flatnonzero(new)
        highest = np.array([weight * self.worth[at].max() for at, weight in held])
        bounds = highest @ present[:, order[group_starts]]
        group_ends = np.r_[group_starts[1:], len(order)]
        waiting, documents = [], 0
        ranked = np.argsort(-bounds, kind="stable")
        for place, group in enumerate(ranked):
            if bounds[group] < best.least:
                break
            waiting.append(order[group_starts[group]:group_ends[group]])
            documents += len(waiting[-1])
            if documents >= SCORED_AT_ONCE:
                self._score(np.concatenate(waiting), held, best)
                waiting, documents = [], 0
        if waiting:
            self._score(np.concatenate(waiting), held, best)

    def _score(self, rows: np.ndarray, held: list[tuple[slice, int]], best: BestDocuments) -> None:
        rows = np.sort(rows)
        scores = np.zeros(len(rows), np.int64)
        for at, weight in held:
            place = np.searchsorted(self.rows[at], rows)
            place[place == at.stop - at.start] = 0
            scores += np.where(self.rows[at][place] == rows, weight * self.worth[at][place], 0)
        best.add(self.docs[rows], scores)


def rank_documents(counted: DataFrame, queries: dict, vocabulary: int, total: int, words: int, best: int,
                   query_field: StructField) -> DataFrame:
    """Per task, the best documents of its part for each query."""
    schema = StructType([query_field, StructField("doc", LongType()), StructField("score", LongType())])
    columns = to_arrow_schema(schema)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {item: BestDocuments(best) for item in queries}
        for batch in batches:
            block = DocumentBlock(batch, vocabulary, total, words)
            for item, query in queries.items():
                block.rank(query, found[item])
        for item, top in found.items():
            if len(top.docs):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(top.docs), columns.field(0).type),
                                                  pa.array(top.docs, mask=top.docs == NO_ID),
                                                  pa.array(top.scores)], schema=columns)

    return counted.mapInArrow(rank, schema)


def _search_together(docs: DataFrame, items: list, best: int, id_col: str, text_col: str,
                     query_field: StructField) -> DataFrame:
    """Rank all documents for a block of queries whose total size is bounded."""
    spark = docs.sparkSession
    queries: dict[object, Counter] = {}
    for item, texts in items:
        queries[item] = Counter(term for text in texts for term in terms_of(text.encode()))
    words = sorted(set().union(*queries.values()))
    vocabulary = {word: number for number, word in enumerate(words)}
    path = f"{run_folder(spark, 'search')}/counts"
    count_terms(docs, vocabulary, id_col, text_col).write.parquet(path)
    counted = spark.read.parquet(path)
    total, length = counted.agg(F.count("*"), F.sum("n")).first()
    held_by = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([np.floor(1000 * np.log((2 * total + 2) / (2 * held_by.get(t, 0) + 1))) for t in range(len(words))], np.int64)
    numbered = {}
    for item, counts in queries.items():
        terms = np.array([vocabulary[word] for word in counts], np.int64)
        numbered[item] = Query(terms, weight[terms] * np.array([*counts.values()], np.int64))
    return rank_documents(counted, numbered, len(words), total, length or 1, best, query_field)


def search(docs: DataFrame, items: DataFrame, best: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``best`` highest-scoring documents of each item, as item_id, rank (from 1), doc_id and score.

    A term counts more the fewer documents hold it, and less with each repeat in
    a document and with the document's length.  Only scores above 0 count; of
    equal ones the smaller document id comes first.  Ids of documents are whole
    numbers; a null one comes last.  Repeated rows are ranked as often as they come.
    Items with one id are one query with the terms of all its different texts.
    Null or empty texts have no terms, so such an item finds nothing.

    Items are ranked in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    texts = (items.filter(F.length("text") > 0).groupBy("item_id")
                  .agg(F.array_sort(F.collect_set("text")).alias("texts"))
                  .withColumn("bytes", F.expr("aggregate(texts, 0L, (n, text) -> n + octet_length(text))")))
    blocks = 1 + (texts.agg(F.sum("bytes")).first()[0] or 0) // QUERY_BYTES
    query_field = StructField("item_id", items.schema["item_id"].dataType)
    found = None
    for number in range(blocks):
        block = texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).select("item_id", "texts").collect()
        part = _search_together(docs, block, best, id_col, text_col, query_field)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
                 .select("item_id", "rank", F.col("doc").alias("doc_id"), "score"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that each benchmark item most resembles, to judge how far a corpus gives it away."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
