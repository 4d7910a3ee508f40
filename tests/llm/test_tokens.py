from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import ODD_ROWS
from tokenizers import Tokenizer

from courtline.llm import packing, token_files
from courtline.llm.token_ids import WordIds, default_tokenizer, word_ids

TOKENIZER = Tokenizer.from_file(default_tokenizer())
ENCODER = word_ids(open(default_tokenizer(), encoding="utf-8").read())


def plain_ids(text, end):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, end]


def as_list(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab Z.,)*\\'s1é\n\t\r\0\x1c\x85\xa0日½_"), max_size=30))
def test_word_by_word_ids_equal_the_tokenizers(text):
    assert as_list(ENCODER.encode(text)) == plain_ids(text, 0)[:-1]


def test_new_words_before_signs_are_merged_without_cutting_and_kept_once(monkeypatch):
    encoder = WordIds(TOKENIZER)
    text = "A " + " ".join(f"{word}{signs}" for signs in (")", '."', "***", "]") for word in ("xylo", "quorvé", "zimt"))
    cut = []
    monkeypatch.setattr(encoder, "_ids_of", lambda part, ids_of=encoder._ids_of: cut.append(part) or ids_of(part))
    assert as_list(encoder.encode(text)) == plain_ids(text, 0)[:-1]
    assert cut == ["A", ")", '."', "***", "]"] and list(encoder) == text.split(" ")[1:]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.sampled_from([0, 255, 256, 50_000, 70_000, 2**32 - 1]), max_size=2000), st.data())
def test_any_stretch_of_a_token_file_reads_back(ids, data):
    file = token_files.TokenFile(token_files.encode_ids(np.array(ids, np.uint32)))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert len(file) == len(ids) and file.slice(start, stop).tolist() == ids[start:stop]
    if start < len(ids):
        assert file[start] == ids[start]


def test_documents_read_back_from_files_in_order(make_documents, tmp_path):
    index = token_files.write_token_files(make_documents(reversed(ODD_ROWS)), str(tmp_path / "tokens"))
    rows = token_files.read_tokens(token_files.with_starts(index), str(tmp_path / "tokens")).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(rows, ODD_ROWS, strict=True):
        assert (row.doc_id, row.start, as_list(row.ids)) == (doc_id, start, plain_ids(text, 2))
        start += row.n_tokens


def test_every_id_is_packed_once_and_windows_hold_their_capacity(make_documents):
    rows = ODD_ROWS + [(100 + i, "some words " * (i * 37 % 900)) for i in range(150)] + [(4, "one two three four five")]
    pieces = packing.pack_documents(make_documents(rows).coalesce(1)).collect()
    windows, documents = defaultdict(list), defaultdict(list)
    for piece in pieces:
        windows[piece.sequence_id].append((piece.offset, len(piece.ids) // 4))
        documents[piece.doc_id].append((piece.start, as_list(piece.ids)))
    for parts in windows.values():
        filled = 0
        for offset, length in sorted(parts):
            assert offset == filled
            filled += length
        assert filled <= packing.WINDOW_TOKENS
    for doc_id, text in rows:
        copies = 2 if doc_id == 4 else 1
        assert sorted(documents[doc_id]) == sorted(
            (start, ids) for start, ids in documents[doc_id]) and sum(
            len(ids) for _, ids in documents[doc_id]) == copies * len(plain_ids(text, 0))
        if copies == 1:
            assert [i for _, ids in sorted(documents[doc_id]) for i in ids] == plain_ids(text, 0)
    tokens = sum(len(piece.ids) // 4 for piece in pieces)
    assert 1 - tokens / (packing.WINDOW_TOKENS * len(windows)) < 0.03


def test_differencing_balances_and_needs_another_window_only_beyond_capacity():
    sizes = [8, 7, 6, 5, 4]
    sums = np.bincount(packing.difference(sizes, 2), sizes, 2)
    assert sorted(sums) == [14, 16]
    pieces = [packing.Piece(i, 0, b"\0" * 4 * size, size) for i, size in enumerate([6, 6, 6])]
    assert len(packing.pack_group(pieces, 9)) == 3  # two windows have room for 18, but not for three sixes


def test_empty_tables(make_documents, tmp_path):
    assert packing.pack_documents(make_documents([])).count() == 0
    index = token_files.write_token_files(make_documents([]), str(tmp_path / "tokens"))
    assert token_files.read_tokens(token_files.with_starts(index), str(tmp_path / "tokens")).count() == 0


def test_capacity_must_be_positive(make_documents):
    with pytest.raises(ValueError):
        packing.pack_documents(make_documents([]), capacity=0)
