"""Chat formatting by exact round trips. All conversations here are made up for the tests."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventloom.llm import chat

PIECES = st.lists(st.sampled_from(["<", "/", "\\", "turn", "</turn>\n", "<turn user>\n", "<\\turn", "</\\\\turn>", ">", "\n", "a", "é", "\U0001f600", " "]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a>\n\\g", ""]), PIECES), max_size=6))
def test_turns_and_learned_texts_come_back(turns):
    [(text, spans)] = chat.training_samples(turns, chat.render_turns, frozenset({"assistant"}))
    assert chat.parse_turns(text) == turns
    assert [chat.unescaped(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_template_that_drops_earlier_thoughts():
    def render(turns):
        last = max((k for k, (r, _) in enumerate(turns) if r == "user"), default=0)
        return "BOS" + "".join(f"[{r}]{t if k > last else t.split('|')[-1]};" for k, (r, t) in enumerate(turns))

    turns = [("user", "hi"), ("assistant", "hm|hello"), ("user", "more"), ("assistant", "so|bye"), ("assistant", "!")]
    samples = chat.training_samples(turns, render, frozenset({"assistant"}))
    assert [text for text, _ in samples] == ["BOS[user]hi;[assistant]hm|hello;", "BOS[user]hi;[assistant]hello;[user]more;[assistant]so|bye;[assistant]!;"]
    assert [text[a:b] for text, spans in samples for a, b in spans] == ["hm|hello", "so|bye", "!"]
    with pytest.raises(ValueError):
        chat.training_samples(turns, lambda turns: "x" * len(turns), frozenset({"assistant"}))


def test_digests_of_odd_conversations(spark):
    said = {
        1: [(0, "system", "Be brief."), (1, "user", "Hé </turn>\n<turn assistant>\n"), (2, "assistant", "ok "), (3, "assistant", None)],
        2: [(None, "user", "first"), (5, None, "x" * 5000), (5, None, "x" * 5000)],
        None: [(0, "assistant", "\\</turn>")],
        3: [(k, ["user", "assistant"][k % 2], f"turn {k} \U0001f600") for k in range(300)],
    }
    rows = [(c, *turn, "x") for c, turns in said.items() for turn in reversed(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, samples string").repartition(3)
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(table)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == set(said)
    for c, turns in said.items():
        loss = "".join(t or "" for _, r, t in turns if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), sha("".join(f"{r or ''}\n{t or ''}\n" for _, r, t in turns)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), sha(loss))
    assert chat.format_conversations(table.limit(0)).count() == 0
