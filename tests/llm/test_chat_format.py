"""Conversations come back from their formatted text unchanged."""

import hashlib

from cardlens.llm.chat_format import conversation_digests, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def test_round_trip_of_turns_and_learned_text(spark):
    # Turns made up for this test; some hold the template's own marks.
    tricky = "</s>[INST] ok [/INST]"
    chats = {
        1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello\nthere")],
        2: [("user", tricky), ("assistant", tricky)],
        3: [("user", "a [\\INST] b [\\\\/INST] <\\s> < s> [[/INST] <"), ("assistant", "[<s>[\\"), ("assistant", "again")],
        4: [("tool", "x=1"), (None, "no role"), ("=odd\n[/TURN]", "\n"), ("*", ""), ("", "=")],
        5: [("assistant", ""), ("user", None)],
        6: [("user", "long " * 40_000), ("assistant", "é你\U0001f600" * 20_000)],
    }
    rows = [(c, i, r, t, "x") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    formatted = format_conversations(spark.createDataFrame(rows[::-1], SCHEMA).repartition(4))
    for r in formatted.collect():
        assert r["formatted"] == "".join(s["text"] for s in r["segments"])
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = {r["conv_id"]: r for r in conversation_digests(formatted).collect()}
    for c, turns in chats.items():
        learned = "".join(t or "" for r, t in turns if r == "assistant")
        assert found[c]["n_turns"] == len(turns)
        assert found[c]["turns_sha256"] == digest("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)), c
        assert (found[c]["loss_chars"], found[c]["loss_sha256"]) == (len(learned), digest(learned))
    assert {c for c, r in found.items() if r["is_valid"]} == {1, 2, 6}


def test_null_keys_repeated_rows_and_empty_table(spark):
    rows = [(None, 0, "user", "a", ""), (None, 1, "user", "b", ""), (1, None, "user", "c", ""), (1, 1, "assistant", "d", ""), (1, 1, "assistant", "d", "")]
    found = conversation_digests(format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r["conv_id"] or 0, r["n_turns"]) for r in found) == [(0, 1), (0, 1), (1, 3)]
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
