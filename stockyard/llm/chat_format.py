"""Turn conversations into training text, with the assistant's words marked for the loss.

The turns of a conversation are collected and sorted, neighbouring turns of one role are merged into a
block, and the blocks are joined to one text::

    <|im_start|>user<|im_sep|>first turn<|im_sep|>second turn<|im_end|><|im_start|>assistant<|im_sep|>reply<|im_end|>

Texts and roles may hold any characters. A control string inside them gets a backslash after its first
character, or one more if it has some already, so that it is no control string any more and
:func:`read_turns` finds the original turns again. ``loss`` lists the stretches of the text that the model
should learn to write: each assistant turn, without the marks around it.

Defined results: a null text or role is empty; turns with equal numbers are ordered by role, then text, and
repeated rows stay repeated; rows without a turn number come first; rows without a conversation id form one
conversation. A conversation becomes one text, so one task puts it together, however long it is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a block, the role whose turns are learned, and further strings that the tokenizer treats as special."""

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned_role: str = "assistant"
    special: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        first = {c[0] for c in self.controls}
        if any(x in first or x == "\\" for c in self.controls for x in c[1:]):
            raise ValueError("a control string may not hold a backslash or the first character of another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.special

    def _pattern(self, quoted: str) -> str:
        first = "".join(sorted({re.escape(c[0]) for c in self.controls}))
        rest = "|".join(re.escape(c[1:]) for c in self.controls)
        return rf"([{first}]){quoted}(?=\\*(?:{rest}))"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"\\"), "$1")


CHAT = ChatTemplate()


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """``conv_id``, ``text`` and ``loss`` (``start`` from 0 and ``length``, in characters) of each conversation."""
    said = F.struct("turn", template.escape(F.coalesce("role", F.lit(""))).alias("role"),
                    template.escape(F.coalesce("text", F.lit(""))).alias("text"))
    sorted_turns = turns.select("conv_id", said.alias("said")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("said")).alias("turns"))

    def begins_block(i: Column) -> Column:
        return (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])

    blocks = sorted_turns.withColumn("begins", F.filter(F.sequence(F.lit(0), F.size("turns") - 1), begins_block))

    def merged(begin: Column, k: Column) -> Column:
        """All turns of the block as pieces of text, each with whether it is learned."""
        role = F.get("turns", begin)["role"]
        size = F.coalesce(F.get("begins", k + 1), F.size("turns")) - begin
        mark = F.struct(F.lit(template.separator).alias("text"), F.lit(False).alias("learned"))
        texts = F.transform(F.slice("turns", begin + 1, size), lambda t: F.array(
            mark, F.struct(t["text"].alias("text"), (role == template.learned_role).alias("learned"))))
        return F.concat(F.array(F.struct(F.concat(F.lit(template.start), role).alias("text"), F.lit(False).alias("learned"))),
                        F.flatten(texts),
                        F.array(F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("learned"))))

    def add_span(done: Column, piece: Column) -> Column:
        length = F.char_length(piece["text"]).cast("bigint")
        span = F.array(F.struct(done["upto"].alias("start"), length.alias("length")))
        return F.struct((done["upto"] + length).alias("upto"),
                        F.when(piece["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.struct(F.lit(0).cast("bigint").alias("upto"),
                    F.array().cast("array<struct<start: bigint, length: bigint>>").alias("spans"))
    pieces = blocks.select("conv_id", F.flatten(F.transform("begins", merged)).alias("pieces"))
    return pieces.select("conv_id", F.array_join("pieces.text", "").alias("text"),
                         F.aggregate("pieces", none, add_span, lambda done: done["spans"]).alias("loss"))


def read_turns(text: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns that a formatted text holds, as an array of ``role`` and ``text``."""
    written = F.split(text, re.escape(template.end))
    blocks = F.slice(written, 1, F.size(written) - 1)

    def turns_of(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(template.start) + 1)), re.escape(template.separator))
        return F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda t: F.struct(
            template.unescape(F.get(parts, F.lit(0))).alias("role"), template.unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def read_learned(text: Column, loss: Column, template: ChatTemplate = CHAT) -> Column:
    """Everything under the loss mask, as it was said."""
    return F.array_join(F.transform(loss, lambda s: template.unescape(
        F.substr(text, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def describe(formatted: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """What can be read back from each formatted conversation: turns and learned text, as counts and checksums."""
    turns = formatted.select("conv_id", "text", read_turns(F.col("text"), template).alias("turns"),
                             read_learned(F.col("text"), F.col("loss"), template).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.char_length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.char_length("text").cast("bigint").alias("formatted_chars"))
