"""Chat transcripts as training texts of bounded size.

Prefix sums of the turns' tokens cut a conversation into windows at turn
boundaries.  Every window starts with the conversation's system turn and the
last turns before it, as far as the history budget goes; both are repeats, and
only the assistant turns that are new in a window are targets of the loss.  All
steps are SQL functions on columns.

A turn is written as ``<|turn|>role``, a new line, its text and ``<|end|>``.
``<|`` inside a role or text gets a backslash between its two characters, and
one more where there are some, so no text can look like a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import stored

TURN, END, LINE = "<|turn|>", "<|end|>", "<|n|>"
#: Tokens of a turn besides its text.
TURN_TOKENS = 5
#: Turns whose tokens are summed up in one step.
BLOCK_TURNS = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def token_count(text: Column) -> Column:
    """Words of up to six letters or digits, or parts of longer ones, and other marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,6}|[^\p{L}\p{N}\s]"))


def format_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    budget: int = 1024,
    history: int = 128,
) -> DataFrame:
    """Rows by turn to rows by window: the id, ``window_start`` (tokens before
    it), ``n_repeated`` (its leading turns that earlier windows have), ``text``
    and ``loss``, the spans (start, stop) of ``text`` that are targets, in code
    points with ``stop`` exclusive.

    A window has up to ``budget`` tokens, unless a single turn or the system turn
    has more: no text is cut.  A null role or text is empty.  Rows that repeat a
    turn number are turns of their own, ordered by role and text; a null number
    comes first, and null ids make one conversation.
    """
    text_of = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    t = turns.select(
        F.struct(F.col(id_col).alias("id")).alias("conv"), F.col(turn_col).alias("turn"), text_of(role_col).alias("role"), text_of(text_col).alias("text")
    )
    t = t.withColumn("tokens", token_count(F.col("text")) + TURN_TOKENS)
    t = t.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(2**62))))
    # Prefix sums in two steps, so that a long conversation isn't one task's work.
    sums = t.groupBy("conv", "block").agg(F.sum("tokens").alias("size"))
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("size").over(earlier("conv").orderBy("block")), F.lit(0))
    t = t.join(sums.select("conv", "block", ahead.alias("ahead")), ["conv", "block"])
    inside = F.sum("tokens").over(earlier("conv", "block").orderBy("turn", "role", "text"))
    t = t.withColumn("start", F.col("ahead") + F.coalesce(inside, F.lit(0)))

    first = (F.col("start") == 0) & (F.col("role") == "system")
    # Written once, as the windows and each kind of repeat read the turns again.
    t = stored(t.select("conv", "start", "tokens", "role", "text", first.alias("first")), "turns")
    system = t.where("first").select("conv", F.col("tokens").alias("system_tokens"))
    # Turns that start in the same stretch of half the room make a window; a turn longer than that has its own.
    room = F.greatest(F.lit(1), F.floor((budget - history - F.coalesce("system_tokens", F.lit(0))) / 2))
    window = F.struct(F.floor(F.col("start") / room).alias("stretch"), (F.col("tokens") > room).alias("long"))
    placed = t.join(system, "conv", "left").withColumn("window", window)
    windows = stored(placed.groupBy("conv", "window").agg(F.min("start").alias("window_start")), "windows")
    turn = F.struct("start", "role", "text")
    own = placed.join(windows, ["conv", "window"]).select("conv", "window_start", F.lit(False).alias("repeated"), turn.alias("turn"))

    later = windows.where("window_start > 0")
    near = F.floor(F.col("start") / max(1, history))
    behind = (
        t.where(~F.col("first")).withColumn("near", F.explode(F.array(near, near + 1)))
        .join(later.withColumn("near", F.floor(F.col("window_start") / max(1, history))), ["conv", "near"])
        .where((F.col("start") < F.col("window_start")) & (F.col("window_start") - F.col("start") <= history))
    )
    kept = t.where("first").join(later.drop("window"), "conv")
    repeats = [x.select("conv", "window_start", F.lit(True).alias("repeated"), turn.alias("turn")) for x in (behind, kept)]
    parts = own.unionAll(repeats[0]).unionAll(repeats[1]).groupBy("conv", "window_start").agg(
        F.sort_array(F.collect_list(F.struct("turn.start", "repeated", "turn.role", "turn.text"))).alias("turns")
    )
    pieces = F.transform(
        "turns",
        lambda x: F.struct(
            F.concat(F.lit(TURN), F.replace(escape(x["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n")).alias("head"),
            escape(x["text"]).alias("body"),
            (~x["repeated"] & (x["role"] == "assistant")).alias("target"),
        ),
    )
    parts = parts.withColumn("pieces", pieces)

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["head"])
        stop = start + F.length(x["body"])
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct((stop + len(END)).alias("at"), F.when(x["target"], F.concat(done["loss"], span)).otherwise(done["loss"]).alias("loss"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, stop: int>>)").alias("loss"))
    return parts.select(
        F.col("conv.id").alias(id_col),
        "window_start",
        F.size(F.filter("turns", lambda x: x["repeated"])).alias("n_repeated"),
        F.array_join(F.transform("pieces", lambda x: F.concat(x["head"], x["body"], F.lit(END))), "").alias("text"),
        F.aggregate("pieces", nothing, place, lambda done: done["loss"]).alias("loss"),
    )


def read_conversations(windows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Reads the output of :func:`format_conversations` back, a row per window:
    the id, ``window_start``, ``turns`` (role, text) without repeats,
    ``targets``, the texts under the loss mask, and ``n_chars``, its length."""
    turns = F.slice(F.split("text", r"<\|turn\|>"), F.col("n_repeated") + 2, F.greatest(F.lit(0), F.size(F.split("text", r"<\|turn\|>"))))

    def read(turn: Column) -> Column:
        cut = F.instr(turn, "\n")
        body = F.substring(turn, cut + 1, F.length(turn) - cut - len(END))
        role = F.substring(turn, F.lit(1), cut - 1)
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    target = lambda x: unescape(F.substring(F.col("text"), x["start"] + 1, x["stop"] - x["start"]))
    return windows.select(
        id_col,
        "window_start",
        F.transform(turns, read).alias("turns"),
        F.transform("loss", target).alias("targets"),
        F.length("text").alias("n_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and says, from the formatted text alone, what
    each holds: turns, targets of the loss and size."""
    back = read_conversations(format_conversations(turns))
    joined = back.select(
        "conv_id",
        "n_chars",
        F.size("turns").alias("n"),
        F.struct(
            "window_start",
            F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "").alias("turns"),
            F.array_join("targets", "").alias("targets"),
        ).alias("window"),
    ).groupBy("conv_id").agg(
        F.sum("n").cast("long").alias("n_turns"),
        F.sum("n_chars").cast("long").alias("formatted_chars"),
        F.sort_array(F.collect_list("window")).alias("windows"),
    )
    all_of = lambda field: F.array_join(F.transform("windows", lambda x: x[field]), "")
    return joined.select(
        "conv_id",
        "n_turns",
        F.sha2(all_of("turns"), 256).alias("turns_sha256"),
        F.length(all_of("targets")).cast("long").alias("loss_chars"),
        F.sha2(all_of("targets"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
