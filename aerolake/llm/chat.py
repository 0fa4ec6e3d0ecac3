"""Chat conversations as training examples, one for each reply, in DataFrame functions only."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``start`` role ``message`` text ``end``.

    A control string inside a role or a text gets a backslash after its first
    character, and one more if it had some already, so that it is never read as
    control and comes back unchanged. ``foreign`` names control strings of other
    templates, which are treated likewise because a tokenizer may know them.
    """

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    foreign: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

    def __post_init__(self):
        controls = (self.start, self.message, self.end, *self.foreign)
        firsts = {c[:1] for c in controls}
        if any(len(c) < 2 or "\\" in c or firsts & set(c[1:]) for c in controls):
            raise ValueError("control strings need two characters, no backslash, "
                             "and a first character that no other part of one has")

    def _place(self, before: str) -> str:
        """Pattern of the places behind the first character of a control string, ``before`` its rest."""
        rests: dict[str, list[str]] = {}
        for c in (self.start, self.message, self.end, *self.foreign):
            rests.setdefault(c[0], []).append(re.escape(c[1:]))
        return "|".join(rf"(?<={re.escape(first)}){before}(?=\\*(?:{'|'.join(rest)}))" for first, rest in rests.items())

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._place(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._place(r"\\"), "")


def reply_examples(turns: DataFrame, template: ChatTemplate = ChatTemplate(), trained_role: str = "assistant",
                   id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """One example for each reply: all turns up to it, with only the reply's own text trainable.

    Returns the conversation's id, ``example`` (from 1), ``text``, and ``loss_start`` and
    ``loss_length``, the trainable characters of ``text`` (counted from 0). Turns behind the
    last reply make one more example without trainable text (both null), so every turn is in
    the last example of its conversation. As each reply repeats what came before it, the
    output grows with the square of a conversation's length; it is made row by row, and only
    one conversation's turns must fit in a task.

    Null roles and texts are written as empty ones. Turns go by ``turn_col``, nulls first, ties
    by role and text; repeated rows are turns of their own. Null ids form one conversation.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    conversations = turns.groupBy(F.col(id_col).alias(id_col)).agg(F.array_sort(F.collect_list(F.struct(
        # array_sort puts null fields first, as a plain sort does.
        F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")))).alias("turns"))
    written = conversations.select(id_col, F.transform("turns", lambda t: F.struct(
        (t.role == trained_role).alias("trained"),
        F.concat(F.lit(template.start), template.escape(t.role), F.lit(template.message)).alias("head"),
        template.escape(t.text).alias("body"))).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: F.element_at("turns", i).trained | (i == F.size("turns")))
    last = F.element_at("turns", F.col("upto"))
    earlier = F.array_join(F.transform(F.slice("turns", 1, F.col("upto") - 1),
                                       lambda t: F.concat(t.head, t.body, F.lit(template.end))), "")
    return (written.select(id_col, "turns", F.posexplode(ends).alias("place", "upto"))
            .select(id_col, (F.col("place") + 1).alias("example"), last.alias("last"),
                    F.concat(earlier, last["head"]).alias("context"))
            .select(id_col, "example", F.concat("context", "last.body", F.lit(template.end)).alias("text"),
                    F.when(F.col("last.trained"), F.length("context")).alias("loss_start"),
                    F.when(F.col("last.trained"), F.length("last.body")).alias("loss_length")))


def read_examples(examples: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id") -> DataFrame:
    """The conversations that the examples were made from, read from their text and loss marks alone.

    Returns the id, ``turns`` (role and text of each), ``replies`` (the trainable texts in
    order, escapes undone) and ``formatted_chars``, the characters of all its examples together.
    """
    # Both marks are control strings, so no role or text holds them.
    parts = F.transform(F.filter(F.split("text", re.escape(template.start)), lambda t: t != ""),
                        lambda t: F.split(F.substring_index(t, template.end, 1), re.escape(template.message)))
    learned = F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length"))
    whole = examples.groupBy(id_col).agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.when(F.col("loss_start").isNotNull(), F.struct("example", learned.alias("text")))))
        .alias("replies"))
    return whole.select(
        id_col, F.transform(parts, lambda t: F.struct(
            template.unescape(t[0]).alias("role"), template.unescape(t[1]).alias("text"))).alias("turns"),
        F.transform("replies", lambda r: template.unescape(r.text)).alias("replies"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of all conversations and of their trainable text, read back from the formatted examples."""
    read = read_examples(reply_examples(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("replies", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"),
                       F.sha2(learned.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
