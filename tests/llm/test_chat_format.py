"""Formatted conversations against a plain reading of the turns. All turns are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from stockyard.llm import chat_format

SCHEMA = "conv_id bigint, turn int, role string, text string, turns string, loss int"
PARTS = [*chat_format.CHAT.controls, "\\", "<", "[", "s>", "|im_end|>", "é", "🙂", "\n", " ", "word", "$1"]


def read(spark, rows):
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA))
    back = formatted.select("conv_id", "text", "loss", chat_format.read_turns(F.col("text")).alias("turns"),
                            chat_format.read_learned(F.col("text"), F.col("loss")).alias("learned"))
    return {r.conv_id: r for r in back.collect()}


def test_any_text_is_read_back(spark):
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "<|im_sep|>"]),
             "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))), "x", 1)
            for c in range(60) for t in range(rng.randint(1, 9))]
    for conv, found in read(spark, rows).items():
        said = [(r[2], r[3]) for r in rows if r[0] == conv]
        assert [(t.role, t.text) for t in found.turns] == said
        assert found.learned == "".join(text for role, text in said if role == "assistant")


def test_neighbouring_turns_of_one_role_share_a_block(spark):
    rows = [(1, 2, "assistant", "c", "x", 1), (1, 0, "user", "a", "x", 1), (1, 1, "user", "b", "x", 1)]
    found = read(spark, rows)[1]
    assert found.text == ("<|im_start|>user<|im_sep|>a<|im_sep|>b<|im_end|>"
                          "<|im_start|>assistant<|im_sep|>c<|im_end|>")
    assert [found.text[s.start:s.start + s.length] for s in found.loss] == ["c"]


def test_odd_rows(spark):
    rows = [(None, 0, "user", "x", "x", 1), (1, None, None, None, "x", 1), (1, 0, "user", "a", "x", 1), (1, 0, "user", "a", "x", 1),
            (2, 0, "assistant", "", "x", 1)]
    found = read(spark, rows)
    assert [(t.role, t.text) for t in found[1].turns] == [("", ""), ("user", "a"), ("user", "a")]
    assert found[None].learned == found[2].learned == ""
    assert not read(spark, [])


def test_long_text_and_description(spark):
    text = "<s>" * 500_000
    formatted = chat_format.format_conversations(spark.createDataFrame([(1, 0, "assistant", text, "x", 1)], SCHEMA))
    found = chat_format.describe(formatted).first()
    assert (found.n_turns, found.loss_chars, found.formatted_chars) == (1, 1_500_000, 2_000_000 + 41)


def test_control_strings_must_stay_apart():
    with pytest.raises(ValueError):
        chat_format.ChatTemplate(special=("<<SYS>>",))
