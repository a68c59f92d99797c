"""Cut conversations into training windows of a bounded size.

Turns are laid end to end by the prefix sums of their tokens. Each window repeats the
system turn and some history, which count towards the budget, and takes as many new turns
as still fit. Every CHUNK turns a new window begins, so very long conversations are cut in
parallel. The loss mask covers an assistant turn only in the window that it belongs to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import token_counts
from ledgerlens.llm.jobs import ranks_file
from ledgerlens.llm.storage import stored

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
CHUNK = 256


def escape(text: Column) -> Column:
    """Put a backslash into every "<|", so that no text can hold a control string. Ones
    that look escaped already get another, which keeps it reversible."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _head(role: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))


def laid_out(conversations: DataFrame, ranks_path: str) -> DataFrame:
    """Turns with their number in the conversation and the tokens before and up to them.
    Sums run within chunks of turn numbers and then over the chunks.

    A turn's tokens are those of its formatted text. No token spans two turns, so the sums
    are exact. They are stored, because counting costs far more than reading them."""
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv"), F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    formatted = F.concat(_head(F.col("role")), escape(F.col("text")), F.lit(END))
    turns = stored(turns.withColumn("tokens", token_counts(formatted, ranks_path)), "chat-turns").withColumn(
        "chunk", F.floor(F.col("turn") / CHUNK))
    earlier = Window.partitionBy("conv").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = turns.groupBy("conv", "chunk").agg(F.sum("tokens").alias("sum"), F.count("*").alias("n")).select(
        F.col("conv").alias("b_conv"), F.col("chunk").alias("b_chunk"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("sum"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"))
    inside = Window.partitionBy("conv", "chunk").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    return (turns.withColumn("upto", F.sum("tokens").over(inside)).withColumn("at", F.count("*").over(inside) - 1)
            .join(before, F.col("conv").eqNullSafe(F.col("b_conv")) & (F.col("chunk") == F.col("b_chunk")))
            .select("conv", "role", "text", "tokens", (F.col("at") + F.col("n")).alias("at"),
                    (F.col("sum") + F.col("upto") - F.col("tokens")).alias("start"), (F.col("sum") + F.col("upto")).alias("stop")))


# Where windows begin: a turn that no longer fits into the room opens the next one.
_FIRSTS = """aggregate(sizes, struct(0L as used, cast(array() as array<bigint>) as firsts),
    (a, x) -> if(size(a.firsts) > 0 and a.used + x.tokens <= room, struct(a.used + x.tokens as used, a.firsts as firsts),
        struct(x.tokens as used, concat(a.firsts, array(x.at)) as firsts)), a -> a.firsts)"""


def fill_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """``turns`` with their window, named by the number of its first turn, and the tokens of the
    conversation's system turn."""
    system = turns.where("at = 0 and role = 'system'").select(F.col("conv").alias("of"), F.col("tokens").alias("system"))
    chunk = F.floor(F.col("at") / CHUNK)
    firsts = (turns.groupBy("conv", chunk.alias("f_chunk")).agg(F.sort_array(F.collect_list(F.struct("at", "tokens"))).alias("sizes"))
              .join(system, F.col("conv").eqNullSafe(F.col("of")), "left")
              .select(F.col("conv").alias("f_conv"), "f_chunk", "sizes", F.coalesce("system", F.lit(0)).alias("system"))
              .withColumn("room", budget - history - F.col("system"))
              .select("f_conv", "f_chunk", "system", F.expr(_FIRSTS).alias("firsts")))
    return (turns.join(firsts, F.col("conv").eqNullSafe(F.col("f_conv")) & (chunk == F.col("f_chunk")))
            .withColumn("window", F.expr("array_max(filter(firsts, x -> x <= at))")).drop("f_conv", "f_chunk", "firsts"))


def format_windows(conversations: DataFrame, budget: int = 2048, history: int = 256,
                   ranks_path: str | None = None) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as windows of whole turns.

    Returns conv_id, window (rising within a conversation), text, n_repeated (turns at the
    start that only give context) and loss (spans of characters to train on: the text of
    each assistant turn, once). A window has at most ``budget`` tokens in all: the system turn
    if the conversation begins with one, up to ``history`` tokens of earlier turns, and its own
    turns. Only a turn that has no room beside the system turn exceeds that; it stands alone
    with it. Null texts and roles are empty; turns without a
    number come first, and ones with the same number follow role and text. Repeated rows
    are turns of their own, rows without conv_id one conversation.

    Tokens are those of the vocabulary in ``ranks_path``, else the library's own. It has no
    special tokens, so the template's control strings count with all their parts."""
    turns = stored(fill_windows(laid_out(conversations, ranks_path or ranks_file()), budget, history), "chat-windows")
    spare = budget - F.max("system") - F.sum("tokens")
    starts = turns.groupBy("conv", "window").agg(
        F.min("start").alias("first"), F.greatest(F.least(F.lit(history), spare), F.lit(0)).alias("history")).where("first > 0")
    system = turns.where("at = 0 and role = 'system'").select(F.col("conv").alias("of"), "role", "text", "at")
    kept = starts.join(system, F.col("conv").eqNullSafe(F.col("of"))).select("conv", "window", "at", "role", "text")
    # A turn that starts at most ``history`` tokens before a window lies in one of two cells.
    width = max(history, 1)
    cell = F.floor(F.col("first") / width)
    near = starts.select(F.col("conv").alias("of"), "window", "first", "history", F.explode(F.array(cell - 1, cell)).alias("cell"))
    recent = (turns.drop("window").where("not (at = 0 and role = 'system')").join(
        near, F.col("conv").eqNullSafe(F.col("of")) & (F.floor(F.col("start") / width) == F.col("cell")))
        .where((F.col("stop") <= F.col("first")) & (F.col("start") >= F.col("first") - F.col("history")))
        .select("conv", "window", "at", "role", "text"))
    context = kept.unionByName(recent).withColumn("own", F.lit(False))
    pieces = turns.select("conv", "window", "at", "role", "text", F.lit(True).alias("own")).unionByName(context)

    head = _head(F.col("role"))
    body = escape(F.col("text"))
    return (pieces.select("conv", "window", F.struct(
                "at", "own", F.concat(head, body, F.lit(END)).alias("piece"), F.length(head).alias("skip"),
                F.when(F.col("own") & (F.col("role") == "assistant"), F.length(body)).alias("target")).alias("p"))
            .groupBy("conv", "window").agg(F.sort_array(F.collect_list("p")).alias("p"))
            .select(F.col("conv").alias("conv_id"), "window", F.array_join("p.piece", "").alias("text"),
                    F.expr("size(filter(p, x -> not x.own))").alias("n_repeated"), F.expr(_LOSS).alias("loss")))


_LOSS = """aggregate(p, struct(0 as at, array() :: array<struct<start: int, count: int>> as spans),
    (a, x) -> struct(a.at + length(x.piece) as at, if(x.target > 0,
        concat(a.spans, array(struct(a.at + x.skip as start, x.target as count))), a.spans) as spans),
    a -> a.spans)"""


def read_back(windows: DataFrame) -> DataFrame:
    """Read whole conversations from their windows: conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256 and formatted_chars. A conversation's windows pass one by one,
    so its length does not matter for memory."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != now:
                    done += [_totals(now, state)] if state else []
                    now, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = TURN.findall(row["text"])[row["n_repeated"]:]
                state[0] += len(turns)
                for role, text in turns:
                    state[1].update(f"{unescape(role.replace(BREAK, chr(10)))}\n{unescape(text)}\n".encode())
                for span in row["loss"]:
                    text = unescape(row["text"][span["start"]:span["start"] + span["count"]])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(row["text"])
            if done:
                yield pa.RecordBatch.from_pylist(done, _TOTALS)
        if state:
            yield pa.RecordBatch.from_pylist([_totals(now, state)], _TOTALS)

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        scan, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


_TOTALS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _totals(conv: int | None, state: list) -> dict:
    turns, said, chars, learned, formatted = state
    return dict(zip(_TOTALS.names, (conv, turns, said.hexdigest(), chars, learned.hexdigest(), formatted)))


def format_report(conversations: DataFrame) -> DataFrame:
    """What the formatted windows hold of each conversation, read back from them."""
    return read_back(format_windows(conversations))
