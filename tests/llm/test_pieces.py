import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import ODD_ROWS

from courtline.llm.pieces import DoubleArrayTrie, PieceEncoder, PieceModel, default_model, piece_columns


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(PieceModel.load(default_model()))


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=40))
def test_every_text_comes_back(encoder, text):
    assert encoder.decode(encoder.encode(text)) == text


def test_pieces_have_the_highest_total_score():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.5, "▁a": -4.0, "▁ab": -9.0, "ba": -1.0}
    model = PieceModel({p: (i, s) for i, (p, s) in enumerate(scores.items())}, list(range(100, 356)), -19.0)

    def best(spelled):
        """Highest score over all ways to cut the text, single unknown characters included."""
        if not spelled:
            return 0.0
        cuts = [scores[spelled[:n]] + best(spelled[n:]) for n in range(1, 4) if spelled[:n] in scores]
        return max(cuts + ([model.unknown + best(spelled[1:])] if spelled[0] not in scores else []))

    encoder = PieceEncoder(model)
    names = list(scores)
    for text in ("ab", "aab", "abab", "babba", "axb", "bbaaab"):
        ids = encoder.best_pieces(f" {text}")
        found = sum(scores[names[i]] if i < 100 else model.unknown for i in ids)
        assert found == pytest.approx(best(f"▁{text}")), text
        assert encoder.decode(encoder.encode(text)) == text


def test_trie_finds_its_keys_and_nothing_else():
    keys = [b"a", b"ab", b"abc", b"b", b"\xff\x00", b"\x00"]
    trie = DoubleArrayTrie(keys)

    def find(key):
        state = 0
        for code in key:
            following = trie.base[state] + code
            if trie.check[following] != state:
                return -1
            state = following
        return trie.value[state]

    assert [find(key) for key in keys] == list(range(len(keys)))
    assert [find(key) for key in (b"", b"ac", b"\xff", b"abcd", b"c")] == [-1] * 5


def test_odd_documents(spark, make_documents):
    encode, decode = piece_columns(spark)
    docs = make_documents([(i, text or "") for i, text in ODD_ROWS])
    coded = docs.select("text", encode("text").alias("coded"))
    rows = coded.select("text", "coded.restore", decode("coded.ids").alias("back")).collect()
    assert all(r.restore and r.text == r.back for r in rows)
