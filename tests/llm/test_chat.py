"""Formatted conversations read back whole, and targets carry loss once."""

import hashlib

from pyspark.sql import functions as F

from retailcast.llm.chat import chat_windows, read_windows
from retailcast.llm.jobs import chat_digests

SCHEMA = "conv_id long, turn long, role string, text string, start string"

# Invented turns; some hold the template's own marks.
TURNS = [
    (1, 0, "system", "be brief", "x"), (1, 1, "user", "a <|end|>\n b", None), (1, 2, "assistant", "<\\|turn|> <|", "x"),
    (1, 3, "user", None, "x"), (1, 4, "assistant", "é" * 50 + " \\ <|end|>\n<", "x"),
    (2, 0, "user\n%0A", "", "x"), (None, None, None, None, None), (3, 5, "assistant", "word " * 300, "x"),
    (4, 0, "user", "again", "x"), (4, 0, "user", "again", "x"), (5, 2000, "assistant", "late", "x"), (5, 3, "assistant", "early", "x"),
] + [(6, i, ("system", "user", "assistant")[(i > 0) + (i > 0 and i % 2 == 0)], f"t{i} " + "w " * (i % 9), "x") for i in range(60)]


def _expected():
    out = {}
    for conv, turn, role, text, _ in sorted(TURNS, key=lambda t: (t[0] or -1, -1 if t[1] is None else t[1], t[2] or "", t[3] or "")):
        turns, loss = out.setdefault(conv, ([], []))
        turns.append(f"{role or ''}\n{text or ''}\n")
        if role == "assistant":
            loss.append(text or "")
    return {k: (len(t), "".join(t), "".join(x)) for k, (t, x) in out.items()}


def test_windows_read_back_every_turn_and_every_target_once(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).repartition(3)
    for size, history in ((1024, 128), (30, 12), (8, 4)):
        got = read_windows(chat_windows(turns, size, history)).collect()
        assert {r.conv_id: (r.n_turns, r.turns, r.loss) for r in got} == _expected()
    for r in chat_digests(turns).collect():
        n, text, loss = _expected()[r.conv_id]
        assert (r.n_turns, r.loss_chars) == (n, len(loss))
        assert r.turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_later_windows_keep_the_system_turn_and_some_history(spark):
    windows = chat_windows(spark.createDataFrame(TURNS, SCHEMA), 60, 20).where("conv_id = 6").orderBy("window").collect()
    assert len(windows) > 3
    assert windows[0].context == 0
    for w in windows[1:]:
        assert w.text.startswith("<|turn|>system\nt0") and w.context >= 2
        assert len(w.text.split()) < 60 + 2 * 20 + 40


def test_no_turns(spark):
    assert chat_digests(spark.createDataFrame([], SCHEMA)).where(F.lit(True)).count() == 0
