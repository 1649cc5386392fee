"""Conversations as training text that can be parsed back without loss.

A turn is written as ``### Role: text</turn>`` and a line feed. A text may hold the
same marks, by accident or to forge a turn, so each turn takes a round trip: it is
written plainly, read back by the parser below, and compared with its source. Where
they differ, the marks inside the text are escaped, and then the two are identical.

Everything is built from Spark's own functions, and texts never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BETWEEN, CLOSE = "### ", ": ", "</turn>"
LEARNED_ROLE = "assistant"
# After a backslash, one letter stands for each mark. The backslash itself comes first.
ESCAPES = {"\\": "\\b", "###": "\\h", CLOSE: "\\t", ":": "\\c"}


def escape(text: Column) -> Column:
    """Replace backslashes and marks. In the result each backslash starts one of the codes."""
    return reduce(lambda x, pair: F.replace(x, F.lit(pair[0]), F.lit(pair[1])), ESCAPES.items(), text)


def unescape(text: Column) -> Column:
    """Undo ``escape``. The backslash comes last, so no code can appear on the way."""
    return reduce(lambda x, pair: F.replace(x, F.lit(pair[1]), F.lit(pair[0])), reversed(ESCAPES.items()), text)


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(BETWEEN), text, F.lit(CLOSE + "\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role, text``.

    A turn starts at every ``###``. After one space comes its role, which ends at the first
    colon. Its text ends at the first closing mark after that.
    """
    parts = F.filter(F.split(formatted, OPEN.strip()), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, BETWEEN, 1)
        rest = F.substr(part, F.char_length(role) + len(BETWEEN) + 1)
        return F.struct(unescape(F.substr(role, F.lit(2))).alias("role"), unescape(F.substring_index(rest, CLOSE, 1)).alias("text"))

    return F.transform(parts, turn)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, segments``.

    ``segments`` cuts ``formatted`` into pieces of ``text`` and ``loss``. Loss is true
    for the texts of the assistant and false for all else.

    Turns are ordered by number, then role, then text. A missing number comes first,
    and repeated rows stay repeated turns. A null role or text counts as empty, and
    rows without a conversation id form one conversation. An empty table gives an
    empty result. A conversation is one value, so it has to fit into a task's memory.
    """
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    def intact(role: Column, text: Column) -> Column:
        """A turn as it is written, if the parser reads the source back from it, and null otherwise."""
        read_back = parse(render(role, text))
        same = (F.size(read_back) == 1) & (read_back[0]["role"] == F.col("role")) & (read_back[0]["text"] == F.col("text"))
        return F.when(same, F.struct(role.alias("role"), text.alias("text")))

    written = F.coalesce(intact(F.col("role"), F.col("text")), intact(escape(F.col("role")), escape(F.col("text"))),
                         F.raise_error(F.lit("a turn does not survive its round trip")).cast("struct<role:string,text:string>"))
    written = rows.withColumn("written", written).select("conv_id", F.struct(
        "turn", "role", "text", F.col("written.role").alias("written_role"), F.col("written.text").alias("written_text")).alias("t"))

    def cut(t: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(F.concat(F.lit(OPEN), t["written_role"], F.lit(BETWEEN)), F.lit(False)),
                       piece(t["written_text"], t["role"] == LEARNED_ROLE),
                       piece(F.lit(CLOSE + "\n"), F.lit(False)))

    conversations = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    segments = conversations.select("conv_id", F.flatten(F.transform("turns", cut)).alias("segments"))
    return segments.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def summarize(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all read back from the output, to compare with the source."""
    turns = parse(F.col("formatted"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (formatted.select("conv_id", turns.alias("turns"), learned.alias("learned"), F.char_length("formatted").alias("chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.col("chars").cast("long").alias("formatted_chars")))
