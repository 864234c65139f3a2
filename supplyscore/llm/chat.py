"""Format conversations as training texts, with a mask of what to learn from.

A conversation becomes one text:

    <|start|>user<|message|>Hello<|next|>Are you there?<|end|><|start|>assistant<|message|>Yes.<|end|>

Adjacent turns of one role share a header and are told apart by ``<|next|>``.
Control strings inside roles and texts, those of this template and of other
common ones, are broken up by a backslash after their first character, and
backslashes are doubled; so a text can't forge a turn and all turns can be
read back exactly. Everything is an array or string expression of Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"
#: Role whose texts are learnt.
LEARNT_ROLE = "assistant"

#: First characters of control strings: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL_STARTS = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings; null is empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"({_CONTROL_STARTS})", "$1\\\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, segments, formatted)`` for ``(conv_id, turn, role, text)``.

    ``segments`` holds the consecutive parts ``(text, learnt)`` of the formatted
    text, where ``learnt`` marks the loss mask. Turns are sorted by ``turn``
    (null first), then role and text; repeated rows are repeated turns. Null
    roles and texts are empty, and a null ``conv_id`` is a conversation too. A
    conversation is one training example, so its turns come together in a row.
    """
    turn = F.struct("turn", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def parts(t: Column, i: Column) -> Column:
        header = F.concat(F.lit(START), t.role, F.lit(MESSAGE))
        role_before = F.get("turns", i - 1).role
        lead = F.when(i == 0, header).when(role_before == t.role, F.lit(NEXT)).otherwise(F.concat(F.lit(END), header))
        return F.array(
            F.struct(lead.alias("text"), F.lit(False).alias("learnt")),
            F.struct(t.text.alias("text"), (t.role == LEARNT_ROLE).alias("learnt")),
        )

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learnt")))
    segments = F.concat(F.flatten(F.transform("turns", parts)), last)
    return sorted_turns.select("conv_id", segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s.text), "")
    )


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, in order."""
    def texts(block: Column) -> Column:
        role = F.split_part(block, F.lit(MESSAGE), F.lit(1))
        body = F.regexp_replace(F.split_part(block, F.lit(MESSAGE), F.lit(2)), r"<\|end\|>$", "")
        return F.transform(
            F.split(body, r"<\|next\|>"), lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
        )

    blocks = F.split(formatted, r"<\|start\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), texts))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back and return a digest of each.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the mask.
    """
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s.learnt), lambda s: unescape(s.text)), "")
    done = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learnt.alias("learnt"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
