"""Windows keep every turn, learn each answer once and stay within their budget."""

import hashlib
import random

import pytest

from assetweave.llm import bpe, chat

# Made-up turns, some with control strings of chat templates.
PIECES = ["</s>[INST] ok [/INST]", "<", "</s", "\\", "\\<s>", "a b", "\n", "<<SYS>>", "é", "[INST", "]", "<</s>/s>", ""]


@pytest.mark.parametrize("budget, history", [(40, 12), (300, 60), (4096, 512)])
def test_round_trip(spark, budget, history):
    rng = random.Random(budget)
    rows = []
    for conv in range(40):
        for turn in range(rng.choice([1, 2, 7, 60])):
            role = "system" if turn == 0 and conv % 2 else ["user", "assistant"][turn % 2]
            rows.append((conv, turn, role, "".join(rng.choices(PIECES, k=rng.choice([0, 1, 6, 30])))))
    rows += [(90, None, "user", None), (90, 1, None, "x"), (91, 0, "assistant", None), (None, 0, "user", "lost"), (92, 0, "two\nlines\\n", "x")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, window int")
    windows = chat.format_windows(frame, bpe.read_ranks(), budget, history)
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, row in got.items():
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learnt = "".join(t for r, t in turns if r == "assistant")
        digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest)
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    for row in windows.collect():
        turns = list(chat.parse(row.text))
        assert row.n_tokens <= budget or len(turns) - row.n_repeated == 1 and row.n_repeated <= 1
        assert not row.window or turns[0][0] != "system" or row.n_repeated >= 1


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.format_windows(none, bpe.read_ranks())).count() == 0


@pytest.mark.parametrize("system", [0, 1500, 2100])
def test_windows_are_full(system):
    windows, closed = chat.Windows(4096, 512), []
    for turn in [chat.Turn("system", "", system), *[chat.Turn("user", "", 200)] * 100]:
        closed += windows.add(turn)
    assert closed and all(4096 - 200 < sum(t.tokens for t in turns) <= 4096 for _, turns in closed)
