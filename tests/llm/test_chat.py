"""All chat turns here are made up for the tests."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationwise.llm.chat import Template, chat_digests, format_chats, learned_text, read_turns, training_text

COLUMNS = "conv_id long, turn int, role string, text string, segments int, row int"
TEMPLATE = Template()


def formatted(spark, rows, template=TEMPLATE):
    chats = format_chats(spark.createDataFrame([(*r, 1, 2) for r in rows], COLUMNS).repartition(3), template)
    text = training_text(F.col("segments"))
    return {r.conv_id: r for r in chats.select(
        "conv_id", text.alias("text"), learned_text(F.col("segments"), template).alias("learned"),
        read_turns(text, template).alias("turns")).collect()}


def test_neighbouring_turns_of_one_role_are_merged(spark):
    chat = formatted(spark, [(1, 3, "assistant", "yes"), (1, 0, "system", "be kind"), (1, 2, "user", "sure?"), (1, 1, "user", "hi")])[1]
    assert chat.text == ("<|im_start|>system<|im_sep|>be kind<|im_end|><|im_start|>user<|im_sep|>hi<|im_next|>sure?<|im_end|>"
                         "<|im_start|>assistant<|im_sep|>yes<|im_end|>")
    assert chat.learned == "yes"
    assert [tuple(t) for t in chat.turns] == [("system", "be kind"), ("user", "hi"), ("user", "sure?"), ("assistant", "yes")]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "a<|im_sep|>"]), st.lists(st.sampled_from(
    [*TEMPLATE.marks, "\\", "<", "[", "\n", "<|im_", "INST]", "<\\|im_end|>", "ü🙂", "$0", " "]), max_size=8).map("".join)),
    min_size=1, max_size=6), min_size=1, max_size=40))
def test_any_text_comes_back(spark, chats):
    """Texts full of control strings, parts of them and backslashes."""
    found = formatted(spark, [(c, t, *turn) for c, turns in enumerate(chats) for t, turn in enumerate(turns)])
    for c, turns in enumerate(chats):
        assert [tuple(t) for t in found[c].turns] == turns
        assert found[c].learned == "".join(text for role, text in turns if role == "assistant")
        assert found[c].text.count("<|im_end|>") == 1 + sum(a[0] != b[0] for a, b in zip(turns, turns[1:]))
        assert "</s>" not in found[c].text


def test_odd_rows(spark):
    long_text = "word </s> " * 100_000
    rows = [(1, None, "user", "first"), (1, 1, None, None), (1, 1, None, None), (1, 2, "assistant", long_text),
            (None, 1, "user", "stray"), (None, 1, "user", "stray"), (None, 2, "assistant", "other")]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], COLUMNS)
    found = sorted(map(tuple, chat_digests(table).drop("formatted_chars").collect()), key=lambda r: (r[0] is None, r[1]))

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == [(1, 4, digest(f"user\nfirst\n\n\n\n\nassistant\n{long_text}\n"), len(long_text), digest(long_text)),
                     (None, 1, digest("assistant\nother\n"), 5, digest("other")),
                     (None, 2, digest("user\nstray\n" * 2), 0, digest(""))]
    assert chat_digests(table.limit(0)).isEmpty()


def test_long_conversation(spark):
    turns = [(5, i, ("user", "assistant")[i // 2 % 2], f"turn {i}") for i in range(20_000)]
    found = formatted(spark, turns)[5]
    assert [tuple(t) for t in found.turns] == [t[2:] for t in turns]


def test_no_python_in_the_plan(spark):
    plan = chat_digests(spark.createDataFrame([], COLUMNS))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("marks", [("<a>", "<a>b"), ("ab", "bc"), ("a\\b",), ("aba",)])
def test_ambiguous_control_strings_are_refused(marks):
    with pytest.raises(ValueError, match="can't be told"):
        Template(foreign=marks)
