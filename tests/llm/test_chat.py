"""Chat layouts and exact round trips of formatted turns. All conversations here are made up for the tests."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.llm import chat


def test_layouts(spark):
    messages = "array<struct<role: string, content: string>>"
    records = spark.createDataFrame([
        (1, "q", "a", None, None, None, None),
        (2, None, None, "do", None, "done", None),
        (3, None, None, "do", "it", "done", None),
        (4, None, None, None, None, None, [("system", "s"), ("user", None)]),
        (5, "q", None, None, None, "done", None),
        (6, None, None, None, None, None, []),
    ], f"text long, prompt string, completion string, instruction string, input string, output string, messages {messages}")
    found = {r["text"]: r["turns"] and [tuple(t) for t in r["turns"]] for r in chat.with_turns(records).collect()}
    assert found == {1: [("user", "q"), ("assistant", "a")], 2: [("user", "do"), ("assistant", "done")],
                     3: [("user", "do\n\nit"), ("assistant", "done")], 4: [("system", "s"), ("user", None)], 5: None, 6: []}


def test_other_layouts(spark):
    shared = spark.createDataFrame([([("human", "q"), ("gpt", "a"), ("tool", "t")],)],
                                   "conversations array<struct<from: string, value: string>>")
    assert [tuple(t) for t in chat.with_turns(shared).first()["turns"]] == [("user", "q"), ("assistant", "a"), ("tool", "t")]
    assert chat.with_turns(spark.createDataFrame([(1,)], "id long")).first()["turns"] is None


TEXT = st.one_of(st.none(), st.lists(st.sampled_from([
    *chat.CONTROL_STRINGS, *"<[/\\|>]s", "$1", "\n", "ü𝒜", "INST]", "|im_end|>", "<\\|im_end|>"])).map("".join))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), TEXT), TEXT), max_size=5), min_size=60, max_size=60))
def test_round_trip(spark, conversations):
    frame = spark.createDataFrame([(turns,) for turns in conversations], f"turns {chat.TURNS}")
    parts = frame.withColumn("parts", chat.format_turns(F.col("turns"))).withColumn("written", chat.formatted_text(F.col("parts")))
    rows = parts.select("turns", "written", chat.read_turns(F.col("written")).alias("back"),
                        chat.learned_texts(F.col("parts")).alias("learned")).collect()
    for row in rows:
        turns = [(role or "", text or "") for role, text in row["turns"]]
        assert [tuple(t) for t in row["back"]] == turns
        assert row["learned"] == [text for role, text in turns if role == "assistant"]
        assert row["written"].count(chat.END) == row["written"].count(chat.START) == len(turns)
        for control in ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>"):
            assert control not in row["written"]


@pytest.mark.parametrize("empty", [False, True])
def test_rows_by_turn(spark, empty):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "a"), (None, 0, "user", "x"), (None, 0, "user", "x"),
            (2, None, None, None)]
    frame = spark.createDataFrame([] if empty else rows, "conv_id long, turn int, role string, text string").withColumn("messages", F.lit(1))
    found = sorted(((r["conv_id"], [tuple(m) for m in r["messages"]]) for r in chat.group_messages(frame).collect()), key=repr)
    one = [("user", "x")]
    assert found == ([] if empty else [(1, [("user", "a"), ("assistant", "a"), ("assistant", "b")]), (2, [(None, None)]), (None, one), (None, one)])
