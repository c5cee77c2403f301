"""The quality network and chat windows. All texts are made up for the tests."""

import numpy as np

from loadgate.llm import chat, quality_model
from loadgate.llm.encoders import vocabulary


def test_network_learns_and_scores_whole_texts(spark):
    rng = np.random.default_rng(0)
    words = ["river", "stone", "walks", "under", "bright", "morning", "light"]
    good = [" ".join(rng.choice(words, 80)) for _ in range(150)]
    bad = [" ".join(w + "$$%" for w in rng.choice(words, 60)) for _ in range(150)]
    net = quality_model.train(good[:100] + bad[:100], [1] * 100 + [0] * 100)
    right = [net.score(t) > 0.5 for t in good[100:]] + [net.score(t) < 0.5 for t in bad[100:]]
    assert np.mean(right) > 0.95
    long_text = " ".join(good * 40)
    assert np.isclose(net.score(long_text), net.score(long_text, block=1 << 24))
    rows = spark.createDataFrame([(1, None), (2, ""), (3, good[0])], "doc_id long, text string")
    scores = rows.select(quality_model.quality_score(net, quality_model.whole_text())).collect()
    assert scores[0] == scores[1] and all(0 <= s[0] <= 1 for s in scores)


def test_training_leaves_held_out_documents_alone(spark):
    docs = spark.range(200).selectExpr("id as doc_id", "concat('text ', id) as text")
    labels = spark.range(200).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    texts, qualities = quality_model.training_sample(docs, labels, {0: 20, 1: 500})
    held = {f"text {r[0]}" for r in docs.where(quality_model.is_held_out(docs.doc_id)).collect()}
    assert held and not held & set(texts) and qualities.count(0) == 20


def test_escape_round_trip():
    for text in ("", "\\", "</turn>", r"\</turn> \\<turn>", "a\n</turn>\nb", "<turn>system\n\\n"):
        formatted, _ = chat.format_window([chat.Turn("a\n<turn>b\\n", text, 1), chat.Turn("assistant", text, 1)], 0)
        assert list(chat.read_window(formatted)) == [("a\n<turn>b\\n", text), ("assistant", text)]


def test_windows_repeat_history_within_the_budget():
    turns = [chat.Turn("system", "s", 10), *(chat.Turn("assistant" if i % 2 else "user", str(i), 30) for i in range(9)),
             chat.Turn("user", "long", 500)]
    windows = list(chat.windows(turns, 100, 2))
    assert [t for window, repeated in windows for t in window[repeated:]] == turns
    assert all(sum(t.tokens for t in w) <= 100 for w, _ in windows[:-1]) and windows[-1] == ([turns[-1]], 0)
    assert all(w[0].role == "system" and repeated == 3 for w, repeated in windows[1:-1])


def test_conversations_read_back(spark):
    rows = [(1, 1, "assistant", "b</turn>"), (1, 0, "user", None), (None, 0, None, "x"), (1, 1, "assistant", "b</turn>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.chat_windows(turns, vocabulary("byte_bpe_50k.tiktoken"), 12)).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[None].n_turns) == (3, 16, 1)
    assert chat.conversation_digests(turns.where("false")).count() == 0
