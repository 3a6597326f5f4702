"""Format conversations as training windows of bounded length with a loss mask.

Each turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside texts and
roles every ``<|`` gets a second bar, so no text can form a control mark, and
dropping that bar restores the text. A conversation longer than the budget is
cut between turns: running sums of turn lengths deal the turns out to windows,
every window starts with the system turn, repeats a little of the previous
window as context, and only assistant texts that are new in the window carry
loss. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: What counts as one token of length: a run of letters and digits, or another visible character.
_UNIT = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
#: Tokens that the marks around a turn take.
_MARKS = 4


def _escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _restored(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Training windows of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, window (from 0), n_turns, n_repeated (leading turns that an
    earlier window holds too), n_tokens, text and loss, an array of (start,
    length) in code points of the assistant texts to learn from.

    A window takes at most ``budget`` length units unless a single turn is longer
    than its share; such a turn gets a window of its own and stays whole. Turns go by
    turn number, missing numbers last, equal ones by role and text; repeated rows
    are turns of their own. A missing role or text counts as empty. The first turn
    is repeated in each window if its role is "system". Other columns are ignored;
    no rows give no windows.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        (F.regexp_count(text, F.lit(_UNIT)) + _MARKS).cast("long").alias("tokens"),
    )
    conv = Window.partitionBy("conv_id")
    order = conv.orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    rows = rows.withColumn("pos", F.row_number().over(order))
    rows = rows.withColumn("is_system", (F.col("pos") == 1) & (F.col("role") == "system"))
    own = F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))
    rows = rows.withColumn("stop", F.sum(own).over(so_far)).withColumn("start", F.col("stop") - own)
    rows = rows.withColumn("system", F.coalesce(F.max(F.when(F.col("is_system"), F.col("tokens"))).over(conv), F.lit(0)))
    # A cell is half of what is left for new turns: turns that start in it end less than a cell later.
    half = F.floor(F.greatest(F.lit(budget) - F.col("system") - history, F.lit(budget // 4)) / 2)
    rows = rows.withColumn("cell", F.when(~F.col("is_system"), F.floor(F.col("start") / half)))
    rows = rows.withColumn("long", F.col("tokens") > half)
    cut = F.lag("cell").over(order).isNull() | (F.lag("cell").over(order) != F.col("cell")) | F.col("long") | F.lag("long").over(order)
    rows = rows.withColumn("cut", F.when(F.col("is_system"), 0).otherwise(cut.cast("int")))
    rows = rows.withColumn("window", F.greatest(F.sum("cut").over(so_far) - 1, F.lit(0)))
    rows = rows.withColumn("last", F.max("window").over(conv))
    rows = rows.withColumn("window_stop", F.max("stop").over(Window.partitionBy("conv_id", "window")))

    def use(window: Column, repeated: bool) -> Column:
        return F.struct(window.cast("long").alias("window"), F.lit(repeated).alias("repeated"))

    once = F.array(use(F.col("window"), False))
    again = F.when(
        F.col("is_system") & (F.col("last") > 0),
        F.concat(once, F.transform(F.sequence(F.lit(1).cast("long"), F.greatest("last", F.lit(1))), lambda w: use(w, True))),
    ).when(
        ~F.col("is_system") & (F.col("window") < F.col("last")) & (F.col("window_stop") - F.col("start") <= history),
        F.concat(once, F.array(use(F.col("window") + 1, True))),
    ).otherwise(once)
    head = F.concat(F.lit(START), F.replace(_escaped(F.col("role")), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"))
    uses = rows.select("conv_id", "pos", "role", "tokens", head.alias("head"), _escaped(F.col("text")).alias("body"), F.inline(again))
    uses = uses.withColumn("written", F.concat("head", "body", F.lit(END + "\n")))
    inside = Window.partitionBy("conv_id", "window").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    uses = uses.withColumn("at", F.sum(F.length("written")).over(inside) - F.length("written") + F.length("head"))
    learn = (F.col("role") == "assistant") & ~F.col("repeated")
    span = F.when(learn, F.struct(F.col("at").cast("long").alias("start"), F.length("body").cast("long").alias("length")))
    grouped = uses.groupBy("conv_id", "window").agg(
        F.count("*").alias("n_turns"),
        F.count_if("repeated").alias("n_repeated"),
        F.sum("tokens").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("pos", "written"))).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("loss"),
    )
    return grouped.select(
        "conv_id", "window", "n_turns", "n_repeated", "n_tokens", F.array_join(F.col("turns.written"), "").alias("text"), "loss"
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """The conversations read back from formatted windows, one row each.

    Returns conv_id, turns (array of role and text, each turn once, in order),
    learned (the text under the loss mask, unescaped) and formatted_chars.
    """
    parts = F.slice(F.split("text", F.lit(r"<\|im_start\|>")), F.col("n_repeated").cast("int") + 2, F.col("n_turns").cast("int"))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(_restored(F.replace(role, F.lit("<|n|>"), F.lit("\n"))).alias("role"), _restored(text).alias("text"))

    learned = F.transform("loss", lambda s: _restored(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = windows.select(
        "conv_id", F.length("text").alias("chars"),
        F.struct("window", F.transform(parts, turn).alias("turns"), F.array_join(learned, "").alias("learned")).alias("w"),
    )
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
    return whole.select(
        "conv_id", F.flatten(F.col("w.turns")).alias("turns"), F.array_join(F.col("w.learned"), "").alias("learned"), "formatted_chars"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read the output back and describe each conversation by lengths and digests."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_turns(chat_windows(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
