"""Conversations as training windows of bounded length.

Prefix sums of the turns' tokens choose where windows begin, always at a turn.
Each window keeps the system turn and repeats some history, and only assistant
texts that no earlier window had are under its loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: Tokens that the three marks of a turn take.
MARK_TOKENS = 3
#: A control string of this or other common templates: its first character, backslashes, and the rest.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash into everything that could be read as a control string."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def _window_starts(turns: Column, budget: int, history: int) -> Column:
    """Indexes of the turns at which windows begin, from the running token sums."""
    system = F.when(turns[0]["role"] == "system", turns[0]["tokens"]).otherwise(0)
    first = F.struct(F.array(F.lit(0)).alias("starts"), F.lit(0).cast("long").alias("before"),
                     F.lit(0).alias("at"))

    def step(done: Column, turn: Column) -> Column:
        opened = F.size(done["starts"]) > 1
        room = F.lit(budget) - F.when(opened, system + history).otherwise(0)
        begin = turn["upto"] - turn["tokens"]
        full = (turn["upto"] - done["before"] > room) & (begin > done["before"])
        return F.struct(F.when(full, F.concat(done["starts"], F.array(done["at"]))).otherwise(done["starts"]).alias("starts"),
                        F.when(full, begin).otherwise(done["before"]).alias("before"), (done["at"] + 1).alias("at"))

    return F.aggregate(turns, first, step)["starts"]


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` as windows of at most ``budget`` tokens.

    Returns a row per window: ``conv_id, window, text, new_at, loss``.  From the
    character ``new_at`` on, ``text`` holds turns that no earlier window had;
    before them come the system turn, if the conversation opens with one, and
    the latest turns of at most ``history`` tokens.  ``loss`` lists the start
    and length of every new assistant text.  Tokens are words, numbers and
    single signs.  A turn that is too long for the budget has a window of its
    own, uncut.  Null roles and texts are empty, rows with a null conv_id form
    one conversation, and rows of the same turn are ordered by role and text.
    """
    role, text = (escape(F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(START), F.col("role"), F.lit(MESSAGE))
    said = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", "turn", "role", F.length(head).alias("head"), F.length("text").alias("length"),
        (F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + MARK_TOKENS).alias("tokens"),
        F.concat(head, "text", F.lit(END)).alias("said"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "said").rowsBetween(Window.unboundedPreceding, 0)
    said = said.withColumn("upto", F.sum("tokens").over(order)).withColumn("place", F.row_number().over(order)).withColumn(
        "chars", F.sum(F.length("said")).over(order))
    listed = said.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", "role", "head", "length", "tokens", "upto", "chars", "said"))).alias("turns"))
    starts = listed.withColumn("starts", _window_starts(F.col("turns"), budget, history))
    opened = starts.select("conv_id", "turns", "starts", F.posexplode("starts").alias("window", "start"))

    all_ = F.col("turns")
    begin = lambda turn, sums, size: turn[sums] - size
    tokens_before = F.get(all_, F.col("start"))["upto"] - F.get(all_, F.col("start"))["tokens"]
    past = F.filter(F.slice(all_, 1, F.col("start")), lambda t: tokens_before - (t["upto"] - t["tokens"]) <= history)
    opened = opened.withColumn("past", past).withColumn(
        "fresh", F.slice(all_, F.col("start") + 1,
                         F.coalesce(F.get("starts", F.col("window") + 1), F.size(all_)) - F.col("start")))
    kept = F.when((all_[0]["role"] == "system") & (F.col("start") > F.size("past")), F.slice(all_, 1, 1)).otherwise(
        F.slice(all_, 1, 0))
    join = lambda part: F.array_join(F.transform(part, lambda t: t["said"]), "")
    opened = opened.withColumn("before", F.concat(join(kept), join(F.col("past")))).withColumn("new", join(F.col("fresh")))
    at, start = F.length("before"), F.col("fresh")[0]
    loss = F.transform(F.filter("fresh", lambda t: t["role"] == "assistant"), lambda t: F.struct(
        (at + begin(t, "chars", F.length(t["said"])) - begin(start, "chars", F.length(start["said"])) + t["head"])
        .cast("int").alias("start"), t["length"].alias("length")))
    return opened.select("conv_id", "window", F.concat("before", "new").alias("text"), at.alias("new_at"),
                         loss.alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """``conv_id, window, turns, targets, chars``: new turns and texts under the loss mask, read back from the format."""
    parts = F.split(F.expr("substring(text, new_at + 1)"), r"<\|start\|>")
    turns = F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.struct(
        unescape(F.substring_index(part, MESSAGE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(part, MESSAGE, -1), END, 1)).alias("text")))
    targets = F.transform("loss", lambda x: unescape(F.substring(F.col("text"), x["start"] + 1, x["length"])))
    return windows.select("conv_id", "window", turns.alias("turns"), targets.alias("targets"),
                          F.length("text").cast("long").alias("chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation, read back from its windows.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line end; ``loss_chars`` and ``loss_sha256`` cover all text under the loss
    mask; ``formatted_chars`` counts what the windows hold, repeated turns
    included.
    """
    read = read_windows(windows).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "targets"))).alias("windows"),
        F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_windows"))
    turns, targets = (F.flatten(F.col("windows")[part]) for part in ("turns", "targets"))
    written = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(targets, "")
    return read.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       "formatted_chars", "n_windows")
