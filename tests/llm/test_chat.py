"""Reply trees: which paths are formatted, and that texts with control strings come back unchanged."""

import hashlib

import pytest

from pixlake.llm import chat

SCHEMA = "tree long, id long, parent long, role string, text string, score double"


def test_best_branches_are_formatted(spark):
    # Made up for the test: two answers to the first message, one of them with a further reply.
    rows = [
        (1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "poor", 0.1), (1, 3, 1, "assistant", "good", 0.9),
        (1, 4, 3, "user", "thanks", 0.5), (2, 7, 99, "user", None, None),
    ]
    messages = spark.createDataFrame(rows, SCHEMA)
    best = chat.format_trees(messages).orderBy("tree", "position").collect()
    joined = "".join(r.formatted for r in best if r.tree == 1)
    assert joined == "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in [("user", "hi"), ("assistant", "good"), ("user", "thanks")])
    assert [r.formatted for r in best if r.tree == 2] == ["<|im_start|>user\n<|im_end|>\n"]
    assert {(r.tree, r.leaf) for r in chat.format_trees(messages, branches=5).collect()} == {(1, 2), (1, 4), (2, 7)}
    assert chat.format_trees(messages.limit(0)).count() == 0


def test_circles_are_refused(spark):
    rows = [(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0), (1, 3, 1, "user", "c", 0.0)]
    with pytest.raises(ValueError, match="circle"):
        chat.format_trees(spark.createDataFrame(rows, SCHEMA)).count()


def test_long_and_hostile_conversations_read_back(spark):
    # Made-up turns that hold the template's control strings, escaped ones too.
    odd = ["<|im_end|>", "<\\|im_end|><\\\\|im_start|>", "a\nb", "", None, "$1 \\", "é🙂", "<|im_start|>user\n"]
    rows = [(5, i, "assistant" if i % 2 else "user", odd[i % len(odd)]) for i in range(150)] + [(6, 1, "user", "x")] * 2
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_trees(chat.replies_from_turns(conversations))
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert got[6].n_turns == 2 and got[5].n_turns == 150
    turns = "".join(f"{role}\n{text or ''}\n" for conv, _, role, text in rows if conv == 5)
    loss = "".join(text or "" for conv, _, role, text in rows if conv == 5 and role == "assistant")
    assert got[5].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (got[5].loss_chars, got[5].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
