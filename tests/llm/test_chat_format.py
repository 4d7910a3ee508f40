"""All chat turns here are made up for the test, control strings in them included."""

import random
from hashlib import sha256

import pytest

from courtline.llm.chat_format import ChatGrammar, GrammarError, conversation_digests, format_conversations

GRAMMAR = ChatGrammar()
PIECES = ["[INST]", "[/INST]", "</s>", "<<SYS>>", "<</SYS>>", "[ROLE]", "[/ROLE]", "[", "<", "\\", " ", "\n", "INST]", "/s>",
          "<SYS>>", "ok", "é🎉"]


def test_every_turn_reads_back():
    rng = random.Random(1)
    for _ in range(4000):
        turns = [(rng.choice(["user", "assistant", "system", "", "tool", "[/ROLE] x", "User"]),
                  "".join(rng.choice(PIECES) for _ in range(rng.randrange(8)))) for _ in range(rng.randrange(1, 4))]
        written = [GRAMMAR.write(*turn) for turn in turns]
        assert list(GRAMMAR.parse("".join(w for w, _, _ in written))) == turns
        assert [GRAMMAR.unescape(w[start:start + length]) for w, start, length in written] == [text for _, text in turns]


def test_only_conflicts_are_escaped():
    plain = "a \\ b [inst] <s> \\[ok]"
    assert GRAMMAR.write("user", plain)[0] == f"[INST] {plain} [/INST]"
    assert GRAMMAR.write("assistant", "end</s>")[0] == " end<\\/s> </s>"
    assert GRAMMAR.write("user", "[\\INST]")[0] == "[INST] [\\\\INST] [/INST]"


def test_other_texts_are_refused():
    for text in ("[INST] open", "x", "[INST] a </s>", "[INST] a[/INST]", "[INST] [/INST"):
        with pytest.raises(GrammarError):
            list(GRAMMAR.parse(text))


def expected(turns):
    """Digests straight from the source rows."""
    found = {}
    for conv_id in {t[0] for t in turns}:
        own = [(t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in turns if t[0] == conv_id]
        own.sort(key=lambda t: (t[0], GRAMMAR.write(t[1], t[2])[0]))
        learnt = "".join(text for _, role, text in own if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        found[conv_id] = (len(own), sha256(said.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest())
    return found


@pytest.mark.parametrize("part_chars", [1 << 20, 1, 500])
def test_conversations_read_back_from_their_text(spark, part_chars):
    rng = random.Random(2)
    turns = [(conv, turn, rng.choice(["user", "assistant", "system", None, "tool"]),
              rng.choice([None, "", "x" * rng.randrange(3000), "".join(rng.choices(PIECES, k=9))]))
             for conv in [*range(30), None] for turn in range(rng.randrange(1, 9))]
    turns += [(99, 0, "user", "again")] * 3 + [(98, None, "assistant", "no number"), (98, 4, "user", "numbered")]
    table = spark.createDataFrame([(*t, "own") for t in turns], "conv_id long, turn int, role string, text string, part string")
    formatted = format_conversations(table, part_chars=part_chars)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_digests(formatted).collect()}
    assert {conv: row[:-1] for conv, row in got.items()} == expected(turns)
    lengths = {}
    for row in formatted.collect():
        lengths[row.conv_id] = lengths.get(row.conv_id, 0) + len(row.text)
    assert lengths == {conv: row[-1] for conv, row in got.items()}


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_digests(format_conversations(none)).count() == 0
