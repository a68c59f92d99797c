"""Training windows hold no more tokens than their budget, and fill it."""

import hashlib

from ledgerlens.llm import chat_format
from ledgerlens.llm.byte_bpe import encode
from ledgerlens.llm.jobs import ranks_file


def test_windows_keep_to_the_budget_in_any_script(spark):
    # Made-up turns in three scripts.
    said = ["Вчера мы долго говорили о погоде. ", "我们昨天谈了很久的天气。", "x = {'a': [1, 2], 'b': None}; "]
    turns = [(c, t, "assistant" if t % 2 else "user", text * (1 + t % 7)) for c, text in enumerate(said) for t in range(80)]
    windows = chat_format.format_windows(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), budget=1024).collect()
    own = [chat_format.TURN.findall(w.text)[w.n_repeated:] for w in windows]
    texts = ["".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in w) for w in own]
    found = encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks_file()).collect()
    sizes = [len(r.ids) // 4 for r in found if len(own[r.doc_id]) > 1]
    assert len(sizes) > 5 and max(sizes) <= 1024


def test_context_counts_towards_the_budget_and_windows_are_full(spark):
    # Made-up chat: a long system turn, then 700 turns, one of them longer than any window.
    turns = [(1, 0, "system", "Answer in short sentences. " * 40)]
    turns += [(1, t, "assistant" if t % 2 == 0 else "user", "We spoke about the weather. " * (5 + t % 11)) for t in range(1, 700)]
    turns[350] = (1, 350, "assistant", "rain and wind " * 900)
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = chat_format.format_windows(table, budget=1024).orderBy("window").collect()
    found = encode(spark.createDataFrame([(i, w.text) for i, w in enumerate(windows)], "doc_id long, text string"), ranks_file())
    sizes = {r.doc_id: len(r.ids) // 4 for r in found.collect()}
    own = [chat_format.TURN.findall(w.text)[w.n_repeated:] for w in windows]
    assert [turn for w in own for turn in w] == [(role, text) for _, _, role, text in turns]
    assert sorted(sizes[i] > 1024 for i in sizes)[-2:] == [False, True]  # only the turn that fits nowhere
    assert all(chat_format.TURN.findall(w.text)[0][0] == "system" for w in windows)
    assert sum(len(w) == 1 for w in own) <= 6 and sum(sizes.values()) > 0.75 * 1024 * len(sizes)


def test_roles_with_line_breaks_are_read_back(spark):
    turns = [("a\nb", "x"), ("<|br|>", "y\n"), ("<\\|br|>\n", "")]
    table = spark.createDataFrame([(7, i, *t) for i, t in enumerate(turns)], "conv_id long, turn int, role string, text string")
    expected = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
    assert [(r.n_turns, r.turns_sha256) for r in chat_format.format_report(table).collect()] == [(3, expected)]
