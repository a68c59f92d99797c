"""Repair the structure of conversations with as few edits as possible.

A well-formed conversation is empty, or it has user and assistant turns in alternation,
ending with an assistant turn, after at most one system turn. Each turn of a damaged one can
be kept, given another role or deleted, and empty turns can be inserted.

Roles and faults make each conversation a short string, and many conversations share parts
of theirs. So the strings are compressed by Re-Pair: frequent pairs of symbols become rules
of a grammar. Each rule gets one min-plus matrix, from the matrices of its two parts. It holds
the cheapest edits for every state before and after these turns. A conversation multiplies the
matrices of the few symbols that are left of it.

Edits are kept as ropes, pairs of shared parts, and only spelled out for the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3
WHITE_SPACE = " \t\n\v\f\r"

# States: at the start, and after a turn of the system, a user or an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The turn that can be put in at each state; no state allows both kinds.
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
# Turns to insert after the last one.
ENDINGS = {START: (0, ""), SYSTEM: (2 * COSTS[INSERT], 2 * INSERT), USER: (COSTS[INSERT], INSERT), ASSISTANT: (0, "")}

FIRST_RULE = 0x4E00

Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> Iterator[str]:
    """The edits in a rope, in order."""
    parts = [rope]
    while parts:
        part = parts.pop()
        if isinstance(part, str):
            yield from part
        else:
            parts += part[::-1]


def _better(new: tuple[int, Rope, Rope], old: tuple[int, Rope, Rope] | None) -> bool:
    """Whether a candidate (cost, first part, rest) is cheaper, or as cheap and earlier in the
    alphabet. From one state, equal edits lead to equal states, and all first parts end with
    the same turn. So two candidates always differ within their first parts."""
    if old is None or new[0] != old[0]:
        return old is None or new[0] < old[0]
    return next((x < y for x, y in zip(letters(new[1]), letters(old[1])) if x != y), False)


def turn_matrix(symbol: str) -> Matrix:
    """The cheapest edits of one turn, with the turns inserted before it. Its symbol is the
    initial of its role, in upper case if its text breaks off, or "x" if it has to go."""
    found: dict[tuple[int, int], tuple[int, Rope, Rope]] = {}
    extra = TRUNCATED if symbol.isupper() else 0
    for state in range(4):
        at, cost, inserted = state, 0, ""
        for _ in range(3):
            choices = [(DELETE, at, 0)]
            if symbol != "x":
                choices += [(REROLE, FOLLOWS[at, NEXT_ROLE[at][0]], extra)]
                choices += [(KEEP, FOLLOWS[at, symbol.lower()], extra)] if (at, symbol.lower()) in FOLLOWS else []
            for edit, to, more in choices:
                new = (cost + COSTS[edit] + more, inserted + edit, "")
                if _better(new, found.get((state, to))):
                    found[state, to] = new
            at, cost, inserted = FOLLOWS[at, NEXT_ROLE[at][0]], cost + COSTS[INSERT], inserted + INSERT
    return {states: (cost, edits) for states, (cost, edits, _) in found.items()}


def product(left: Matrix, right: Matrix) -> Matrix:
    """The cheapest edits of two parts in a row."""
    found: dict[tuple[int, int], tuple[int, Rope, Rope]] = {}
    for (a, b), (cost, edits) in left.items():
        for (c, d), (more, rest) in right.items():
            if b == c and _better((cost + more, edits, rest), found.get((a, d))):
                found[a, d] = (cost + more, edits, rest)
    return {states: (cost, (edits, rest)) for states, (cost, edits, rest) in found.items()}


def cheapest(symbols: str, matrices: dict[str, Matrix]) -> tuple[int, str]:
    """Cost and edits of a whole conversation, from its last symbol to its first."""
    best: dict[int, tuple[int, Rope]] = dict(ENDINGS)
    for symbol in reversed(symbols):
        found: dict[int, tuple[int, Rope, Rope]] = {}
        for (a, b), (cost, edits) in matrices[symbol].items():
            new = (cost + best[b][0], edits, best[b][1])
            if _better(new, found.get(a)):
                found[a] = new
        best = {a: (cost, (edits, rest)) for a, (cost, edits, rest) in found.items()}
    cost, edits = best[START]
    return cost, "".join(letters(edits))


def _compressed(symbols: Column, rules: list[tuple[str, str]]) -> Column:
    for pair, symbol in rules:
        symbols = F.replace(symbols, F.lit(pair), F.lit(symbol))
    return symbols


def frequent_pairs(sequences: DataFrame, rounds: int = 5, most: int = 64) -> list[tuple[str, str]]:
    """Rules (pair, new symbol) for the pairs that all ``sequences`` (column symbols) have most
    often. A round replaces pairs without common symbols, so their order does not matter. Any
    set of rules gives the same repairs; more of them only make shorter products."""
    counted = sequences.groupBy("symbols").agg(F.count("*").alias("n"))
    rules: list[tuple[str, str]] = []
    for _ in range(rounds):
        parts = F.split(_compressed(F.col("symbols"), rules), "")
        pairs = F.when(F.size(parts) > 1, F.zip_with(F.slice(parts, 1, F.size(parts) - 1),
                                                     F.slice(parts, 2, F.size(parts) - 1), lambda x, y: F.concat(x, y)))
        top = (counted.select("n", F.explode(pairs).alias("pair")).groupBy("pair").agg(F.sum("n").alias("n"))
               .where("n > 1").orderBy(F.desc("n"), "pair").limit(most).collect())
        used: set[str] = set()
        for row in top:
            if not used & set(row.pair):
                used |= set(row.pair)
                rules.append((row.pair, chr(FIRST_RULE + len(rules))))
        if not used:
            break
    return rules


def rule_matrices(rules: list[tuple[str, str]]) -> dict[str, Matrix]:
    """One matrix per symbol, each rule's from those of its parts."""
    matrices = {symbol: turn_matrix(symbol) for symbol in "suaoSUAOx"}
    for pair, symbol in rules:
        matrices[symbol] = product(matrices[pair[0]], matrices[pair[1]])
    return matrices


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest repair: conv_id, gaps (missing turn
    numbers), blank, duplicate and truncated (turns, by their first fault), illegal (neighbours
    whose roles cannot follow each other), cost and audit.

    The audit has one letter per edit: K keeps the next turn, R gives it the role that fits, D
    deletes it and I inserts an empty one. Of equally cheap audits, the first in the alphabet
    counts. See ``repaired_turns`` for the order of turns, nulls and repeated rows."""
    turns = _turns(conversations).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("seen") > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    marked = turns.withColumn("seen", seen).select(
        "conv_id", "turn", fault.alias("fault"), initial.alias("initial"), F.lag(initial).over(order).alias("before"),
        F.lag("turn").over(order).alias("last"), F.row_number().over(order).alias("at"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known))
              .otherwise(known))
    new_turn = F.col("last").isNull() | (F.col("last") != F.col("turn"))
    illegal = F.col("before").isNotNull() & ~F.concat("before", "initial").isin("su", "ua", "au")
    found = stored(marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("turn").isNotNull() & new_turn), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(illegal).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("at", symbol.alias("symbol")))).alias("symbols"))
        .withColumn("symbols", F.array_join("symbols.symbol", "")), "conversation-symbols")
    rules = frequent_pairs(found)
    matrices = rule_matrices(rules)

    def evaluate(symbols: pa.Array) -> pa.Array:
        known = lru_cache(10_000)(lambda text: cheapest(text, matrices))
        return pa.array([dict(zip(("cost", "audit"), known(s))) for s in symbols.to_pylist()],
                        pa.struct([("cost", pa.int64()), ("audit", pa.string())]))

    repair = F.arrow_udf(evaluate, "cost long, audit string")
    return found.withColumn("repair", repair(_compressed(F.col("symbols"), rules))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit")


_REPAIRED = pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                       ("text", pa.string())])


def repaired_turns(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """Carry out ``audits``: the turns of all repaired conversations, with conv_id, at (from
    0), edit (K, R or I), role and text.

    Turns are taken by number, ones without a number first, and ones with the same number by
    role and text. Null roles and texts count as empty, and rows without conv_id as one
    conversation. Repeated rows are turns of their own, of which the later ones are duplicates.
    A conversation's turns pass one by one, so neither their number nor long texts fill the
    memory. Each partition holds whole conversations, with their turns in order."""
    turns = _turns(conversations).select("*", F.lit(None).cast("string").alias("audit"), F.lit(True).alias("is_turn"))
    plans = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.lit("").alias("text"), "audit", F.lit(False).alias("is_turn"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, at, edits = None, START, 0, iter("")
        done: list[tuple] = []

        def put(edit: str, role: str, text: str) -> None:
            nonlocal state, at
            state = FOLLOWS[state, role[0]]
            done.append((conv, at, edit, role, text))
            at += 1

        def insert_until_turn() -> str:
            for edit in edits:
                if edit != INSERT:
                    return edit
                put(INSERT, NEXT_ROLE[state], "")
            return ""

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    if not row["is_turn"]:
                        insert_until_turn()
                        conv, state, at, edits = row["conv_id"], START, 0, iter(row["audit"])
                        continue
                    edit = insert_until_turn()
                    if edit != DELETE:
                        put(edit, row["role"] if edit == KEEP else NEXT_ROLE[state], row["text"])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), _REPAIRED)]
                                                 if done else [pa.array([], f.type) for f in _REPAIRED], schema=_REPAIRED)
                done.clear()
        insert_until_turn()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), _REPAIRED)], schema=_REPAIRED)

    return (turns.unionByName(plans).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
            .mapInArrow(scan, "conv_id long, at long, edit string, role string, text string"))


def _digests(repaired: DataFrame) -> DataFrame:
    """A digest of each conversation's lines "role:text", from turns that are in order."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["at"] == 0:
                    done += [(conv, digest.hexdigest())] if digest else []
                    conv, digest = row["conv_id"], hashlib.sha256()
                digest.update(f"{chr(10) if row['at'] else ''}{row['role']}:{row['text']}".encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), names=["of", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], names=["of", "sha256"])

    return repaired.mapInArrow(scan, "of long, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, audit and a digest of the repaired lines for each distinct conv_id of
    ``conversations``. One without ``turns`` has no faults and an empty repair."""
    audits = stored(audit_conversations(turns), "conversation-audits")
    repaired = _digests(repaired_turns(turns, audits))
    wanted = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (wanted.join(audits, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .join(repaired, F.col("id").eqNullSafe(F.col("of")), "left")
            .select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
