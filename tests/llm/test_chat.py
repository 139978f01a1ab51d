"""Chat formatting is reversible and masks just the assistant's texts; all turns are made up."""

import hashlib
import random

from tradelens.llm.chat import chat_digests, chat_text, formatted_chats


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain(rows):
    rows = [(r or "", t or "") for _, r, t in
            sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "", x[2] or ""))]
    loss = "".join(t for r, t in rows if r == "assistant")
    return len(rows), sha("".join(f"{r}\n{t}\n" for r, t in rows)), len(loss), sha(loss)


def test_reads_back_what_was_formatted(spark):
    rng = random.Random(9)
    bits = ["\\", "<|", "|", "<", "<|end|>", "<|turn|>", "<|next|>", "\n", "é", "a", "<\\|", "\\\\", ""]
    chats = {}
    for conv in range(80):
        chats[conv or None] = [
            (rng.choice([i, i, None]), rng.choice(["user", "assistant", "assistant", None, "<|text|>"]),
             rng.choice([None, "".join(rng.choices(bits, k=rng.randint(0, 9)))]))
            for i in range(rng.randint(1, 12))]
    chats[500] = [(i, "assistant", "w" * 40) for i in range(3000)]
    chats[501] = [(1, "user", "same")] * 3
    rows = [(k, *row, 1) for k, turns in chats.items() for row in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int")
    got = {r["conv_id"]: tuple(r)[1:5] for r in chat_digests(formatted_chats(frame)).collect()}
    assert got == {k: plain(turns) for k, turns in chats.items()}


def test_merges_turns_of_one_role(spark):
    rows = [(1, 2, "user", "b"), (1, 1, "user", "a"), (1, 3, "assistant", "c <|end|>")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    text = formatted_chats(frame).select(chat_text("segments")).first()[0]
    assert text == ("<|turn|>user<|text|>a<|next|>b<|end|>\n"
                    "<|turn|>assistant<|text|>c <\\|end|><|end|>\n")
    assert formatted_chats(frame.where("false")).collect() == []
