import hashlib

from odd_rows import ODD_ROWS
from pyspark.sql import functions as F

from courtline.llm import fingerprints


def test_equal_texts_have_equal_fingerprints_and_others_do_not(make_documents):
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(make_documents(ODD_ROWS)).collect()}
    assert len(found) == len(ODD_ROWS)
    assert found[1] == found[2] and found[4] == found[5]
    assert len(set(found.values())) == len(ODD_ROWS) - 2


def test_all_terms_count_in_long_texts_and_repeated_rows(make_documents):
    # Each of 3000 terms is in a fiftieth of the documents; two texts hold them all but one.
    rows = [(i, " ".join(f"t{j}" for j in range(i % 50, 3000, 50))) for i in range(400)]
    long = " ".join(f"t{j}" for j in range(3000))
    rows += [(1000, long), (1000, long), (1001, " ".join(reversed(long.split()))), (1002, long.replace("t777 ", ""))]
    found = [(r.doc_id, r.fingerprint) for r in fingerprints.fingerprint(make_documents(rows)).collect() if r.doc_id >= 1000]
    prints = dict(found)
    assert len(found) == 4 and len(set(found)) == 3 and prints[1000] == prints[1001]
    parts = [{text[i:i + 8] for i in range(0, len(text), 8)} for text in (prints[1000], prints[1002])]
    assert len(parts[0]) > 3 * fingerprints.SUBSETS and len(parts[0] - parts[1]) == 1


def test_lexicon_keeps_the_band(make_documents):
    rows = [(i, " ".join(["all", *["half"] * (i % 2), *["few"] * (i < 5), f"own{i}"])) for i in range(100)]
    known = fingerprints.lexicon(make_documents(rows), lowest_idf=0.5, highest_idf=3.0)
    expected = make_documents([]).sparkSession.sql("select xxhash64('half') a, xxhash64('few') b").first()
    assert {r.term for r in known.collect()} == set(expected)


def test_edited_texts_follow_the_next_document(spark, tmp_path, make_documents, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_DOCUMENTS", 3)  # several blocks, and documents that end one
    rows = [*ODD_ROWS, *((i, f"text number {i} of many " * (i % 7)) for i in range(50, 90, 3))]
    make_documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, str(tmp_path)).collect()}
    ordered = sorted(((i, text or "") for i, text in rows), reverse=True)
    assert len(found) == len(rows)
    for (doc_id, text), (next_id, following) in zip(ordered, ordered[1:] + ordered[:1]):
        row, half = found[doc_id], len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest(), doc_id
        assert (row.near_next == 1) == (row.fingerprint == found[next_id].fingerprint)
        assert 0 <= row.near_edited <= 1


def test_half_a_document_is_still_recognised(spark, medium_dir):
    found = fingerprints.edited_fingerprints(spark, medium_dir)
    nearer = found.agg(F.avg((F.col("near_edited") > F.col("near_next")).cast("int"))).first()[0]
    assert nearer > 0.9


def test_empty_table(spark, tmp_path, make_documents):
    make_documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert fingerprints.edited_fingerprints(spark, str(tmp_path)).count() == 0
