"""Conversations as training text, with a mask of what the model learns to say.

The template, for a user's message and an answer in two parts:

    <|turn|>user<|text|>Hello<|end|>
    <|turn|>assistant<|text|>Hi.<|then|>How are you?<|end|>

Neighbouring turns of one role share a block; <|then|> keeps them apart. Where a text itself
holds something that a template or a tokenizer would take for a control string, a backslash
is put into it, and one more where backslashes are there already, so it can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, THEN, END = "<|turn|>", "<|text|>", "<|then|>", "<|end|>\n"
# Strings that common chat templates use for control: <| of <|...|>, <s>, </s>, [INST], [/INST].
_PLAIN = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_PLAIN), F.lit(r"$1\\$2$3"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_ESCAPED), F.lit("$1$2$3"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conv_id: `segments`, whose texts make up the formatted text in order, each
    with `learned` (the loss mask: true for the texts of `learned_role`), and `formatted`.

    Turns are sorted by turn, then role and text, nulls first; repeated rows are all kept. A
    null role or text counts as empty. Rows with a null conv_id are one conversation. Other
    columns are ignored. All turns of a conversation meet in one row, as its text does.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    places = F.sequence(F.lit(1), F.size("turns"))
    begins = F.filter(places, lambda i: (i == 1) | (F.element_at("turns", i)["role"] != F.element_at("turns", F.greatest(i - 1, F.lit(1)))["role"]))
    chats = chats.withColumn("begins", begins)
    past = F.size("turns") + 1
    blocks = F.transform("begins", lambda begin, k: F.slice("turns", begin, F.coalesce(F.get("begins", k + 1), past) - begin))

    def segment(text: Column | str, learned: Column | bool = False) -> Column:
        text = F.lit(text) if isinstance(text, str) else text
        return F.struct(text.alias("text"), (F.lit(learned) if isinstance(learned, bool) else learned).alias("learned"))

    def spoken(block: Column) -> Column:
        role = F.element_at(block, 1)["role"]
        texts = F.transform(
            block,
            lambda t, k: F.array(
                segment(F.when(k == 0, F.concat(F.lit(TURN), escape(role), F.lit(TEXT))).otherwise(THEN)),
                segment(escape(t["text"]), role == learned_role),
            ),
        )
        return F.concat(F.flatten(texts), F.array(segment(END)))

    chats = chats.withColumn("segments", F.flatten(F.transform(blocks, spoken)))
    formatted = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    return chats.select("conv_id", "segments", formatted.alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text, as they were before merging and escaping."""
    blocks = F.slice(F.split(formatted, r"<\|turn\|>"), 2, F.length(formatted))

    def spoken(block: Column) -> Column:
        parts = F.split(F.substring(block, F.lit(1), F.length(block) - len(END)), r"<\|text\|>|<\|then\|>")
        texts = F.slice(parts, F.lit(2), F.size(parts))
        return F.transform(texts, lambda t: F.struct(unescape(F.element_at(parts, 1)).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, spoken))


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the formatted text and its mask alone:
    n_turns, turns_sha256 (role, line feed, text, line feed for each turn), loss_chars and
    loss_sha256 (all learned text, unescaped and joined), formatted_chars."""
    learned = F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"]))
    read = chats.withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", F.array_join(learned, ""))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
