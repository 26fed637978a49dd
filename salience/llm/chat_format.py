"""Chat conversations as training windows with a loss mask.

The turns of a conversation are laid end to end, and the running total of
their tokens decides which window a turn is new in, so windows are cut between
turns only. Every later window also repeats the system turn and the last few
turns before it, as context, within the same budget. The loss mask covers the
texts of assistant turns where they are new, and never where they are repeated.

A turn is written as ``<|role|>role<|text|>text<|end|>``. Control strings in
roles and texts, of this format and of other common ones, get a backslash
after their first character (one more, if they have some), which
``unescaped`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salience.llm.running import running_total

# A window has up to this many tokens, repeated turns and marks included.
WINDOW_TOKENS = 2048
# Turns that start within the last tokens before a window are repeated in it.
HISTORY_TOKENS = 256
# Where no token counts are given: pieces of words, numbers and other characters.
TOKEN = r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"
MARK_TOKENS = 4  # the three marks of a turn and its role

_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"
ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"


def escaped(text: str | Column) -> Column:
    """The text with its control strings made harmless."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: str | Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    window_tokens: int = WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    tokens_col: str | None = None,
) -> DataFrame:
    """One row per training window: ``conv_id, window, text, n_tokens, n_repeated, loss``.

    ``n_repeated`` turns at the start of ``text`` are context, and ``loss``
    lists the spans under the loss mask as ``start`` (from 0) and ``length``
    in characters. Turns go by turn number, then role and text, nulls first;
    null roles and texts are empty, and a null conversation is one of its
    own. Repeated rows are turns of their own.

    ``tokens_col`` holds the tokens of each text (null: 0); without it they are
    estimated. A window is larger than ``window_tokens`` only if one turn is,
    alone or together with the system turn.
    """
    tokens = F.coalesce(tokens_col, F.lit(0)) if tokens_col else F.regexp_count("text", F.lit(TOKEN))
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
        *([tokens_col] if tokens_col else []),
    ).withColumn("size", tokens.cast("bigint") + MARK_TOKENS)
    rows = rows.withColumn("system", F.when(F.col("role") == "system", F.col("size")).otherwise(0))
    placed = running_total(rows, "size", ["turn", "role", "text"], ["conv_id"], opening="system")

    # Turns are dealt into stretches by where they start, counted after the system turn. The
    # last turn of a stretch may reach beyond it; one that needs more than the room left for
    # that gets a window of its own.
    opening = (F.col("before") == 0) & (F.col("system") > 0)
    stretch = F.greatest(F.lit(window_tokens - 2 * history_tokens) - F.col("system"), F.lit(1))
    at = F.when(opening, -1).otherwise(F.col("before") - F.col("system"))
    own = F.floor(F.greatest("at", F.lit(0)) / F.col("stretch"))
    placed = placed.withColumn("at", at).withColumn("stretch", stretch).withColumn("own", own)
    late = (F.col("at") >= 0) & (F.col("at") >= (F.col("own") + 1) * F.col("stretch") - history_tokens) & (F.col("size") <= history_tokens)
    turn = F.struct("at", "size", "role", "text").alias("turn")
    copies = placed.select(
        "conv_id", "own", "system", turn,
        F.explode(F.when(late, F.array("own", F.col("own") + 1)).otherwise(F.array("own"))).alias("part"),
    )
    later = placed.filter("own > 0").select(F.col("conv_id").alias("of"), F.col("own").alias("part")).distinct()
    system = placed.filter((F.col("role") == "system") & (F.col("at") < 0)).select("conv_id", "own", "system", turn)
    copies = copies.union(system.join(later, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", "own", "system", "turn", "part"))
    fresh = (F.col("own") == F.col("part")) & (F.col("turn.at") >= 0)
    parts = copies.groupBy("conv_id", "part").agg(
        F.max("system").alias("system"),
        F.min(F.when(fresh, F.col("turn.at"))).alias("start"),
        F.max(F.when(fresh, F.col("turn.at"))).alias("last"),
        F.max(F.when(fresh, F.col("turn.at") + F.col("turn.size"))).alias("end"),
        F.sort_array(F.collect_list("turn")).alias("turns"),
    ).filter("start is not null or part = 0")
    start = F.coalesce("start", F.lit(0))
    too_long = (F.col("last") > start) & (F.col("end") - start > window_tokens - history_tokens - F.col("system"))
    span = lambda a, b, k: F.struct(a.alias("start"), b.alias("end"), (2 * F.col("part") + k).cast("int").alias("window"))
    spans = F.when(too_long, F.array(span(start, F.col("last"), 0), span(F.col("last"), F.col("end"), 1))).otherwise(
        F.array(span(start, F.greatest("end", start), 0))
    )
    room = F.least(F.lit(history_tokens), F.lit(window_tokens) - F.col("system") - (F.col("span.end") - F.col("span.start")))
    inside = lambda t: (t["at"] < 0) | ((t["at"] >= F.col("span.start") - F.greatest(room, F.lit(0))) & (t["at"] < F.col("span.end")))
    # The system turn is new where the conversation begins.
    repeated = lambda t: F.when(t["at"] < 0, F.col("span.start") > 0).otherwise(t["at"] < F.col("span.start"))
    windows = parts.withColumn("span", F.explode(spans)).select(
        "conv_id", "span.window",
        F.transform(F.filter("turns", inside), lambda t: t.withField("repeated", repeated(t))).alias("turns"),
    )

    def append(state: Column, t: Column) -> Column:
        head = F.concat(F.lit(ROLE), escaped(t["role"]), F.lit(TEXT))
        body = escaped(t["text"])
        span = F.struct((state["at"] + F.length(head)).alias("start"), F.length(body).alias("length"))
        return F.struct(
            (state["at"] + F.length(head) + F.length(body) + len(END)).alias("at"),
            F.concat(state["parts"], F.array(F.concat(head, body, F.lit(END)))).alias("parts"),
            F.when(~t["repeated"] & (t["role"] == "assistant"), F.concat(state["loss"], F.array(span)))
            .otherwise(state["loss"]).alias("loss"),
        )

    empty = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"),
        F.array().cast("array<struct<start:int,length:int>>").alias("loss"),
    )
    return windows.withColumn("out", F.aggregate("turns", empty, append)).select(
        "conv_id", "window", F.array_join("out.parts", "").alias("text"),
        F.aggregate("turns", F.lit(0).cast("bigint"), lambda n, t: n + t["size"]).alias("n_tokens"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"), F.col("out.loss").alias("loss"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back; one row per conversation.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``: digests of every turn (role and text, each followed by
    LF) and of all text under the loss mask, without what windows repeat.
    """
    marks = lambda part: F.split(F.substring_index(part, ROLE, -1), r"<\|text\|>", 2)
    parts = F.split("text", r"<\|end\|>", -1)
    new = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))
    turn = lambda part: F.concat(unescaped(marks(part)[0]), F.lit("\n"), unescaped(marks(part)[1]), F.lit("\n"))
    masked = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    read = windows.select(
        "conv_id", F.length("text").alias("chars"), F.size(new).alias("n"),
        F.struct("window", F.array_join(F.transform(new, turn), "").alias("turns"), F.array_join(masked, "").alias("loss")).alias("part"),
    )
    whole = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return (
        read.groupBy("conv_id")
        .agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list("part")).alias("parts"))
        .select(
            "conv_id", "n_turns", F.sha2(whole("turns"), 256).alias("turns_sha256"),
            F.length(whole("loss")).cast("bigint").alias("loss_chars"), F.sha2(whole("loss"), 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
