"""Document fingerprints from terms of middling rarity (I-Match).

Terms that nearly every document uses say nothing about one, and terms that
hardly any other uses vanish with the slightest edit.  A fingerprint keeps the
terms between a lowest and a highest inverse document frequency: the lexicon.

One hash over all of them would change with any single term.  The lexicon is
therefore dealt at random into many subsets, from dense to very sparse ones, and
the document's distinct terms in each subset are sorted and hashed together.  An
edit changes the subsets that hold a changed term and leaves the others alone: in
long documents the dense ones change, and the sparse ones tell how much stayed.

Everything runs as DataFrame expressions; texts move between executors once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from courtline.llm.tables import id_and_text, read_table
from courtline.session import shared_root

LOWEST_IDF, HIGHEST_IDF = math.log(10), math.log(1000)  # in a tenth to a thousandth of the documents
SUBSETS = 32            # of each density; a quarter as dense from one to the next
SENT_TERMS = 1_000_000  # a lexicon of up to so many terms is sent to every executor

BLOCK_DOCUMENTS = 2048
MOST_BLOCKS = 10_000


def terms(text: Column) -> Column:
    """Distinct terms of a text: runs of letters and digits in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")


def lexicon(docs: DataFrame, lowest_idf: float = LOWEST_IDF, highest_idf: float = HIGHEST_IDF) -> DataFrame:
    """Hashes of the terms whose inverse document frequency lies between the bounds, counted over all documents.

    A document has a limited number of terms, and each term of the lexicon is in
    a fixed share of the documents at least, so the lexicon stays small however
    many documents there are.
    """
    total = docs.count()
    counts = (docs.select(F.explode(terms(F.col("text"))).alias("term"))
                  .groupBy(F.xxhash64("term").alias("term")).agg(F.count(F.lit(1)).alias("documents")))
    return (counts.filter(F.col("documents").between(total * math.exp(-highest_idf), total * math.exp(-lowest_idf)))
                  .select("term"))


def _trailing_zeros(number: Column) -> Column:
    lowest_bit = number.bitwiseAND(F.bitwise_not(number) + 1)
    return F.bit_count(lowest_bit - 1)


def subset_hashes(texts: DataFrame, known: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """For each row of ``texts`` with terms of the lexicon: ``keys`` and the sorted array ``parts``.

    A part is the number of a subset followed by a 24-bit hash of the row's terms in it,
    shifted to fit a signed integer.
    """
    found = texts.select(*keys, F.explode(terms(F.col(text_col))).alias("word")).select(
        *keys, F.xxhash64("word").alias("term")).join(known, "term")
    # Two more zero bits put a term into a subset a quarter as dense.  The bits are those
    # of a second hash, and the top bit is set so that there always is a lowest one.
    draw = F.xxhash64("term", F.lit(SUBSETS)).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 40))
    density = F.least(F.floor(_trailing_zeros(draw) / 2), F.lit(7))
    subset = density * SUBSETS + F.shiftright(draw, 44) % SUBSETS
    parts = (found.groupBy(*keys, subset.cast("int").alias("subset"))
                  .agg(F.sort_array(F.collect_set("term")).alias("sorted"))
                  .select(*keys, _part(F.col("subset"), F.xxhash64("sorted")).alias("part")))
    return parts.groupBy(*keys).agg(F.sort_array(F.collect_list("part")).alias("parts"))


def _part(subset: Column, value: Column) -> Column:
    return (subset.cast("long") * (1 << 24) + value.bitwiseAND(F.lit(0xFFFFFF)) - (1 << 31)).cast("int")


def whole_text(text: Column) -> Column:
    """The only part of a text that has no terms in the lexicon: a hash of the text."""
    return F.array(_part(F.lit(0xFF), F.xxhash64(text)))


def as_text(parts: Column) -> Column:
    """Eight hexadecimal digits for each part."""
    return F.lower(F.array_join(F.transform(parts, lambda p: F.lpad(F.hex(p.cast("long") + (1 << 31)), 8, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """Share of the subsets used by either fingerprint that have the same hash in both."""
    subsets = lambda parts: F.transform(parts, lambda p: F.shiftright(p, 24))
    either = F.size(F.array_union(subsets(one), subsets(other)))
    return F.size(F.array_intersect(one, other)) / either


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every document, as ``doc_id`` and ``fingerprint``.

    A null text counts as empty.  Equal texts have equal fingerprints.
    """
    texts = id_and_text(docs, id_col, text_col)
    parts = subset_hashes(texts, sent(lexicon(texts)), ["doc_id"], "text")
    return (texts.select("doc_id", whole_text(F.col("text")).alias("whole")).join(parts, "doc_id", "left")
                 .select("doc_id", as_text(F.coalesce("parts", "whole")).alias("fingerprint")))


def sent(known: DataFrame) -> DataFrame:
    """The stored lexicon, marked to be sent to every executor if it is small enough."""
    shared_root(known.sparkSession)
    known = known.checkpoint()
    return F.broadcast(known) if known.count() <= SENT_TERMS else known


def in_blocks(docs: DataFrame) -> DataFrame:
    """Add ``block``, a number that rises with ``doc_id``, with about as many documents in each block."""
    blocks = min(MOST_BLOCKS, docs.count() // BLOCK_DOCUMENTS + 1)
    shares = [i / blocks for i in range(1, blocks)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, MOST_BLOCKS)).first()[0] or [])) if shares else []
    # Binary search for the number of bounds below the id, one step after the other.  As a
    # lambda it would keep Spark from seeing that two uses of the blocks are the same shuffle.
    docs = docs.withColumn("block", F.lit(0))
    for step in (1 << i for i in reversed(range(len(bounds).bit_length()))):
        further = F.col("block") + step
        docs = docs.withColumn("block", F.when(
            F.try_element_at(F.lit(bounds), further) < F.col("doc_id"), further).otherwise(F.col("block")))
    return docs


def _descending() -> WindowSpec:
    return Window.partitionBy("block").orderBy(F.desc("doc_id"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add the text of the next document in descending order of ids; the first one follows the last.

    Documents with ids close to each other form a ``block``, in which
    ``following`` is the next text.  A block's last document has none there, and
    ``borrowed`` instead, the first text of the next block.
    """
    placed = in_blocks(docs)
    firsts = placed.groupBy("block").agg(F.max("doc_id").alias("first_id"))
    by_block = Window.orderBy(F.desc("block"))
    everywhere = by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    successor = firsts.select("block", F.coalesce(
        F.lead("first_id").over(by_block), F.first("first_id").over(everywhere)).alias("doc_id"))
    # There are at most MOST_BLOCKS successors.
    borrowed = (docs.join(F.broadcast(successor), "doc_id").dropDuplicates(["block"])
                    .select(F.col("block").alias("lender"), F.col("text").alias("borrowed")))
    ordered = placed.withColumn("following", F.lead("text").over(_descending()))
    return ordered.join(borrowed, (F.col("block") == F.col("lender")) & F.col("following").isNull(),
                        "left").drop("lender")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far fingerprints survive an edit: every document against itself with its second half replaced.

    The replacement is the beginning of the next document in descending order of
    ids.  ``near_edited`` compares a document's fingerprint with that of its edited
    text, ``near_next`` with that of the next document.
    """
    docs = id_and_text(read_table(spark, folder, "documents"))
    known = sent(lexicon(docs))
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    pairs = with_next_text(docs).withColumn("edited", F.concat(
        F.left("text", length - half), F.left(F.coalesce("following", "borrowed"), half)))
    versions = ["text", "edited", "borrowed"]
    sides = pairs.select("block", "doc_id", F.posexplode(F.array(*versions)).alias("side", "version"))
    of_side = lambda side: F.first(F.when(F.col("side") == side, F.col("parts")), ignorenulls=True)
    parts = (subset_hashes(sides, known, ["block", "doc_id", "side"], "version").groupBy("block", "doc_id")
             .agg(*(of_side(side).alias(f"{name}_parts") for side, name in enumerate(versions))))
    facts = pairs.select("block", "doc_id", length.cast("long").alias("n_chars"),
                         F.sha2(F.col("edited"), 256).alias("edited_sha256"),
                         *(F.when(F.col(name).isNotNull(), whole_text(F.col(name))).alias(name) for name in versions))
    prints = facts.join(parts, ["block", "doc_id"], "left").select(
        "block", "doc_id", "n_chars", "edited_sha256",
        *(F.coalesce(f"{name}_parts", name).alias(name) for name in versions))
    following = F.coalesce(F.lead("text").over(_descending()), "borrowed")
    return prints.withColumn("next", following).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("text")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("next")).alias("near_next"))
