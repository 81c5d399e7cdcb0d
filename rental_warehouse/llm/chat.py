"""Conversations as training text that can be read back turn by turn.

A conversation becomes one text in which marks tell the turns apart. Texts that hold
such marks themselves would be misread, so every turn is read back with the parser
below; where that does not give the turn again, its marks are escaped. Everything is
made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<s>"
#: What stands before and after the text of these roles. Any other role is named in its own mark.
ROLE_MARKS = {
    "user": ("[INST] ", " [/INST]"),
    "assistant": (" ", "</s>"),
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
}
OTHER_MARKS = ("[ROLE]", "[TEXT]", "[/ROLE]")
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"

#: The rest of a mark after its bracket, and any backslashes put before it.
_MARK_END = r"\\*/?(?:s>|INST\]|SYSTEM_PROMPT\]|ROLE\]|TEXT\])"
_MARK = rf"(?<=[<\[])(?={_MARK_END})"
_ESCAPED_MARK = rf"(?<=[<\[])\\(?={_MARK_END})"


def _quoted(mark: str) -> str:
    return mark.replace("[", r"\[").replace("]", r"\]")


#: One turn, from the end of the one before. Each role's text is a group of its own; the last two are a named role and its text.
_TURN = r"(?s)\G(?:" + "|".join(
    [f"{_quoted(before)}(.*?){_quoted(after)}" for before, after in ROLE_MARKS.values()]
    + ["{}(.*?){}(.*?){}".format(*map(_quoted, OTHER_MARKS))]) + ")"


def escape(text: Column) -> Column:
    """The text with a backslash more inside each mark, so that none is left."""
    return F.regexp_replace(text, _MARK, r"\\")


def unescape(text: Column) -> Column:
    """The text as it was before ``escape``."""
    return F.regexp_replace(text, _ESCAPED_MARK, "")


def _segments(role: Column, name: Column, text: Column) -> Column:
    """A turn as pieces of training text, each with whether a model learns to write it."""
    def piece(content: Column, learned: bool = False) -> Column:
        return F.struct(content.alias("text"), F.lit(learned).alias("learned"))

    known = [(role == r, F.array(piece(F.lit(before)), piece(text, r == LEARNED_ROLE), piece(F.lit(after))))
             for r, (before, after) in ROLE_MARKS.items()]
    opening, between, closing = map(F.lit, OTHER_MARKS)
    segments = F.array(piece(F.concat(opening, name, between)), piece(text), piece(closing))
    for is_role, pieces in known:
        segments = F.when(is_role, pieces).otherwise(segments)
    return segments


def joined(segments: Column) -> Column:
    """The training text that segments make up."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(formatted: Column) -> Column:
    """The turns of a training text: an array of structs of ``role`` and ``text``."""
    def turn(rendered: Column) -> Column:
        other = len(ROLE_MARKS) + 1
        role = F.regexp_extract(rendered, _TURN, other)
        text = F.regexp_extract(rendered, _TURN, other + 1)
        for group, (name, (before, _)) in enumerate(ROLE_MARKS.items(), 1):
            is_role = rendered.startswith(before)
            role = F.when(is_role, F.lit(name)).otherwise(role)
            text = F.when(is_role, F.regexp_extract(rendered, _TURN, group)).otherwise(text)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(F.regexp_replace(formatted, f"^{START}", ""), F.lit(_TURN), F.lit(0)), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``segments`` and ``formatted``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. ``formatted`` is the training text, ``segments`` the pieces that it
    consists of, in order, each with ``learned``: whether it is the text of an
    assistant. A trainer can encode the pieces one by one and so knows the tokens that
    count towards the loss.

    Null roles and texts are empty. Turns come in the order of ``turn``, null first;
    turns with the same number, repeated rows among them, all stay, in the order of role
    and text. Rows without ``conv_id`` form one conversation. A conversation is one row
    and therefore has to fit into the memory of a task.

    Texts are changed only where they would be misread. Each conversation is read back
    as a whole, and one that does not give its turns again is an error.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    clear = parse(joined(_segments(role, role, text))) == source
    whole = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), clear.alias("clear")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"),
                                             "role", "text", "clear"))).alias("turns"))

    def segments(t: Column) -> Column:
        return F.when(t["clear"], _segments(t["role"], t["role"], t["text"])).otherwise(
            _segments(t["role"], escape(t["role"]), escape(t["text"])))

    start = F.array(F.struct(F.lit(START).alias("text"), F.lit(False).alias("learned")))
    rendered = whole.select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"),
        F.concat(start, F.flatten(F.transform("turns", segments))).alias("segments"))
    formatted = joined(F.col("segments"))
    return rendered.select("conv_id", "segments", F.when(parse(formatted) == F.col("source"), formatted).otherwise(
        F.raise_error(F.concat(F.lit("a conversation cannot be read back from its training text: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    ).alias("formatted"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, from the training text alone.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed;
    ``loss_sha256`` covers the unescaped texts that a model learns to write.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
    read = conversations.select("conv_id", parse(F.col("formatted")).alias("turns"), learned.alias("learned"), F.length("formatted").alias("chars"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").cast("bigint").alias("formatted_chars"))
