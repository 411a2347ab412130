"""Repairs the turns of chat conversations with the fewest changes, and says what it changed.

A sound conversation is empty, or an optional system turn and then user and
assistant turns by turns, ending with the assistant. Blank turns and turns that
repeat an earlier one are deleted; the others can be kept, given another role or
deleted, and empty turns can be inserted, each at a price.

1. Spark puts the turns in order, finds their faults and reduces each turn to a
   symbol: its role and fault. Only places where the symbol changes are gathered.
2. The cheapest changes are found over these runs. What one turn does to the
   price of each state is a small matrix under (min, +); its powers for 2, 4, 8 ...
   equal turns are made once and cached, so a long run costs a few steps. The
   choices are then unrolled from the same powers.
3. The turns stream through in order, after their conversation's choices, and
   come out repaired. A conversation's texts are never in memory together, so one
   of any length can be repaired; its windows and its digest run in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: What the last turn so far was; a conversation may end in the first and last state.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FITS = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: The price of empty turns that complete the conversation from each state.
END = (0, 2 * INSERT, INSERT, 0)
MUST_GO = "-"
COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long"


def _filler(state: int) -> int:
    """The user or assistant turn that can follow."""
    return ASSISTANT if state == USER else USER


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: the letter, the price and the state after it."""
    yield "D", DELETE, state
    if symbol != MUST_GO:
        extra = TRUNCATED * symbol.endswith("t")
        if (symbol[0], state) in FITS:
            yield "K", KEEP + extra, FITS[symbol[0], state]
        yield "R", REROLE + extra, _filler(state)


@lru_cache(maxsize=1024)
def _prices(symbol: str, power: int) -> tuple[tuple[float, ...], ...]:
    """The least price from each state to each other over ``2 ** power`` equal turns, with turns inserted before them."""
    if power:
        half = _prices(symbol, power - 1)
        return tuple(tuple(min(row[k] + half[k][j] for k in range(4)) for j in range(4)) for row in half)
    prices = [[float("inf")] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserted in range(3):
            for _, price, after in _choices(symbol, state):
                prices[start][after] = min(prices[start][after], inserted * INSERT + price)
            state = _filler(state)
    return tuple(map(tuple, prices))


def _before(symbol: str, power: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """The price of the rest from each state before equal turns, given that after them."""
    return tuple(min(a + b for a, b in zip(row, after, strict=True)) for row in _prices(symbol, power))


@lru_cache(maxsize=4096)
def _unroll(symbol: str, power: int, state: int, after: tuple[float, ...]) -> tuple[str, int]:
    """The cheapest choices over ``2 ** power`` equal turns, the first in the alphabet of equals, and the state after them.

    ``after`` is the price of the rest from each state, less that of the cheapest.
    """
    before = _before(symbol, power - 1 if power else 0, after)
    if power:
        left, state = _unroll(symbol, power - 1, state, _relative(before))
        right, state = _unroll(symbol, power - 1, state, after)
        return left + right, state
    letters = ""
    while True:
        options = [(letter, then) for letter, price, then in _choices(symbol, state) if price + after[then] == before[state]]
        if INSERT + before[_filler(state)] == before[state]:
            options.append(("I", _filler(state)))
        letter, state = min(options)
        letters += letter
        if letter != "I":
            return letters, state


def _relative(prices: tuple[float, ...]) -> tuple[float, ...]:
    return tuple(p - min(prices) for p in prices)


@lru_cache(maxsize=4096)
def cheapest_repair(runs: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """The price of the cheapest repair and its letters, for runs of a symbol and its number of turns."""
    steps = [(symbol, power) for symbol, n in runs for power in range(n.bit_length()) if n >> power & 1]
    rest = [END]
    for symbol, power in reversed(steps):
        rest.append(_before(symbol, power, rest[-1]))
    letters, state = [], NOTHING
    for (symbol, power), after in zip(steps, reversed(rest[:-1]), strict=True):
        part, state = _unroll(symbol, power, state, _relative(after))
        letters.append(part)
    return int(rest[-1][NOTHING]), "".join(letters) + "I" * (END[state] // INSERT)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the cheapest repair to the conversations' runs."""
    for batch in batches:
        found = []
        for changes, n in zip(batch["changes"].to_pylist(), batch["n"].to_pylist(), strict=True):
            ends = [c["place"] for c in changes[1:]] + [n + 1]
            found.append(cheapest_repair(tuple((c["symbol"], end - c["place"]) for c, end in zip(changes, ends, strict=True))))
        kept = batch.drop_columns(["changes", "n"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())],
                                         names=[*kept.schema.names, "cost", "audit"])


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with the columns that their order and faults follow from."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.substring(text, 1, 64).alias("start"), F.xxhash64(text).alias("text_key"), text.alias("text"))


ORDER = ["turn", "role", "start", "text_key"]


def _count(condition: Column, name: str) -> Column:
    return F.count_if(condition).alias(name)


def conversation_faults(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults by kind, the ``cost`` of its cheapest repair, and in ``audit`` the letters of its choices.

    The letters are K (keep), R (give another role), D (delete) and I (insert an
    empty turn), in order.
    """
    conversation = Window.partitionBy("conv_id")
    by_place = conversation.orderBy("place")
    rows = _ordered(turns).withColumn("last", F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))).drop("text")
    rows = rows.withColumn("place", F.row_number().over(conversation.orderBy(*ORDER)))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "text_key").orderBy("place")) > 1
    fault = (F.when(F.col("last") == "", "blank").when(repeated, "duplicate")
             .when(~F.col("last").isin(*".!?"), "truncated").otherwise("none"))
    initial = F.left("role", F.lit(1))
    rows = rows.select("conv_id", "place", "turn", initial.alias("initial"), fault.alias("fault"))
    known = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("?")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
              .when(F.col("fault") == "truncated", F.concat(known, F.lit("t"))).otherwise(known))
    rows = rows.withColumn("symbol", symbol)
    rows = rows.withColumns({
        "changed": ~F.lag("symbol").over(by_place).eqNullSafe(F.col("symbol")),
        "pair": F.concat(F.lag("initial").over(by_place), F.col("initial")),
        "new_turn": F.col("turn").isNotNull() & ~F.lag("turn").over(by_place).eqNullSafe(F.col("turn"))})
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0))
    summary = rows.groupBy("conv_id").agg(
        gaps.alias("gaps"), *[_count(F.col("fault") == f, f) for f in ("blank", "duplicate", "truncated")],
        _count(~F.col("pair").isin("su", "ua", "au"), "illegal"), F.max("place").alias("n"),
        F.array_sort(F.collect_list(F.when(F.col("changed"), F.struct("place", "symbol")))).alias("changes"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return summary.mapInArrow(_plan, f"conv_id {id_type}, {COUNTS}, cost long, audit string")


def _after_their_plan(turns: DataFrame) -> DataFrame:
    """Every conversation's faults and choices, followed by its turns in order, all in one partition."""
    faults = conversation_faults(turns)
    plan = F.struct(*[c for c in faults.columns if c != "conv_id"])
    rows = _ordered(turns).withColumn("plan", F.lit(None).cast(faults.select(plan).schema[0].dataType))
    heads = faults.select("conv_id", plan.alias("plan"))
    return (rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("plan").isNull(), *ORDER).select("conv_id", "plan", "role", "text"))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Repaired turns (id, plan, role, text), and at the end of each conversation one without role and text."""
    conversation = plan = None
    letters, state = iter(()), NOTHING

    def until_a_turn() -> Iterator[tuple]:
        nonlocal state, letter
        for letter in letters:
            if letter != "I":
                return
            state = _filler(state)
            yield conversation, plan, "assistant" if state == ASSISTANT else "user", ""

    letter = ""
    for batch in batches:
        for id_, head, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "plan", "role", "text")), strict=True):
            if head is not None:
                if plan is not None:
                    yield from until_a_turn()
                    yield conversation, plan, None, None
                conversation, plan, letters, state = id_, head, iter(head["audit"]), NOTHING
                continue
            yield from until_a_turn()
            if letter == "K":
                state = FITS[role[0], state]
            elif letter == "R":
                state = _filler(state)
                role = "assistant" if state == ASSISTANT else "user"
            if letter != "D":
                yield conversation, plan, role, text
    if plan is not None:
        yield from until_a_turn()
        yield conversation, plan, None, None


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after their cheapest repair: ``conv_id``, ``turn`` from 0 on, ``role`` and ``text``."""
    fields = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn long, role string, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, turn, size = [], 0, 0
        for id_, _, role, text in _repair(batches):
            if role is None:
                turn = 0
                continue
            rows.append((id_, turn, role, text))
            turn, size = turn + 1, size + len(text)
            if len(rows) >= 5000 or size >= 1 << 22:
                yield _batch(rows, names)
                rows, size = [], 0
        yield _batch(rows, names)

    names = {"conv_id": to_arrow_type(turns.schema["conv_id"].dataType), "turn": pa.int64(), "role": pa.string(), "text": pa.string()}
    return _after_their_plan(turns).mapInArrow(run, fields)


def _batch(rows: list[tuple], names: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, names.values(), strict=True)], names=list(names))


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: faults, ``cost`` and ``audit`` as in ``conversation_faults``, and ``repaired_sha256``.

    The digest is that of the repaired turns, ``role:text`` each, joined by line
    ends. Turns are ordered by ``turn``, nulls first, those of the same number by
    role and text; a null role or text is one blank. Only the first fault of a
    turn counts: blank, repeated (role and text as in an earlier turn), or
    truncated (it doesn't end with a full stop, exclamation or question mark).
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    can't follow each other. Turns without a conversation are one conversation
    with a null id. Other columns are ignored.

    ``conversations`` names ids in ``conv_id`` that are reported even if they
    have no turn: with zeros, no choices and the digest of an empty text.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    names = {"conv_id": to_arrow_type(turns.schema["conv_id"].dataType), **dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], pa.int64()),
             "audit": pa.string(), "repaired_sha256": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, digest, joint = [], hashlib.sha256(), ""
        for id_, plan, role, text in _repair(batches):
            if role is not None:
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
                continue
            rows.append((id_, *plan.values(), digest.hexdigest()))
            digest, joint = hashlib.sha256(), ""
            if len(rows) >= 5000:
                yield _batch(rows, names)
                rows = []
        yield _batch(rows, names)

    repairs = _after_their_plan(turns).mapInArrow(run, f"conv_id {id_type}, {COUNTS}, cost long, audit string, repaired_sha256 string")
    if conversations is None:
        return repairs
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    return (ids.join(repairs, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in repairs.columns[1:]]))
