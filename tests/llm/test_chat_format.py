"""Formatted chats read back unchanged, whatever their texts say.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidewater.llm import chat_format as C

PIECES = ["### Assistant: ", "### User:", "</turn>", "<\\/turn>", "\\", "###\\ User: ", "###", " ", "<", "/turn>", "\n", "### =a%3A: ",
          "ok", "é😀", ": ", "=", "Assistant", "\r"]


def random_text(r):
    return "".join(r.choices(PIECES, k=r.randrange(9)))


def test_turns_read_back_whatever_they_say():
    r = random.Random(1)
    for _ in range(20000):
        turns = [(r.choice(["user", "assistant", "", "User", random_text(r)]), random_text(r)) for _ in range(3)]
        made = [C.render(*t) for t in turns]
        assert C.parse("".join(m[0] for m in made)) == turns
        assert [C.unescape(m[0][m[1]:m[2]]) for m in made] == [t for _, t in turns]
        assert all(C.unescape(C.escape(t)) == t for _, t in turns)


def test_only_conflicting_texts_are_escaped():
    assert C.render("assistant", "a < b </turn ### Title: x\\")[0] == "### Assistant: a < b </turn ### Title: x\\</turn>\n".replace("### T", "###\\ T")
    assert C.render("user", "see ### 3: x \\") == ("### User: see ### 3: x \\</turn>\n", 10, 24)
    assert C.render("user", "a</turn>")[0] == "### User: a<\\/turn></turn>\n"
    assert C.render("user", "a<\\/turn>")[0] == "### User: a<\\\\/turn></turn>\n"


@pytest.mark.parametrize("text", ["### User: x", "### User: x</turn>", "x", "### User: x</turn>\n\n", "### User: ### User: </turn>\n"])
def test_broken_conversations_are_refused(text):
    with pytest.raises(ValueError):
        C.parse(text)


def test_read_conversations_equal_their_source(spark):
    r = random.Random(2)
    rows = [(c, t, r.choice(["user", "assistant", "system", None]), r.choice([None, random_text(r), random_text(r)]))
            for c in range(40) for t in range(r.randrange(1, 9))]
    rows += [(50, t, "assistant", f"turn {t} </turn>") for t in range(3000)]
    rows += [(51, None, "assistant", "a"), (51, 0, "user", "b"), (51, 0, "user", "b"), (None, 1, "user", "c"), (52, 1, "assistant", "x\n" * 10 ** 6)]
    shuffled = r.sample(rows, len(rows))
    table = spark.createDataFrame([(*x, "clash") for x in shuffled], "conv_id long, turn int, role string, text string, formatted string")
    got = {x["conv_id"]: tuple(x)[1:] for x in C.read_conversations(C.format_turns(table)).collect()}
    assert set(got) == {x[0] for x in rows}
    for c in got:
        turns = [(role or "", text or "") for i, _, role, text in rows if i == c]
        learnt = "".join(t for role, t in turns if role == "assistant")
        all_ = "".join(f"{role}\n{t}\n" for role, t in turns)
        assert got[c][:4] == (len(turns), hashlib.sha256(all_.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert got[c][4] == sum(len(C.render(*t)[0]) for t in turns)


def test_an_empty_table_has_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert C.read_conversations(C.format_turns(empty)).count() == 0
