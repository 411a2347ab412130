import hashlib
import random
from functools import cache

from shopsight.llm.conversation_repair import cheapest_repair, conversation_repairs, repaired_turns

# Made-up chat turns.
TEXTS = ["Hello there.", "Is it so?", "No", "Yes!  \n", "", " \t", "and then", "Fine.", None]
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", None]
ALLOWED = {("s", ""): "s", ("u", ""): "u", ("u", "s"): "u", ("u", "a"): "u", ("a", "u"): "a"}


def plain_repair(turns):
    """The repair by trying everything; turns are (role, text) in order. Returns counts, cost, audit and repaired turns."""
    faults, seen = [], set()
    for role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        faults.append("b" if not shown else "d" if (role, text) in seen else "t" if shown[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, last, left=2):
        found = []
        filler = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[filler]
        if i == len(turns):
            if last in ("", "a"):
                found.append((0, "", ()))
        else:
            role, text = turns[i]
            then = [(3, "D", (), last)]
            if faults[i] not in ("b", "d"):
                extra = int(faults[i] == "t")
                if (role[0], last) in ALLOWED:
                    then.append((extra, "K", ((role, text),), ALLOWED[role[0], last]))
                then.append((2 + extra, "R", ((name, text),), filler))
            for cost, letter, turn, after in then:
                if rest := best(i + 1, after):
                    found.append((cost + rest[0], letter + rest[1], turn + rest[2]))
        if left and (rest := best(i, filler, left - 1)):
            found.append((2 + rest[0], "I" + rest[1], ((name, ""), *rest[2])))
        return min(found, default=None)

    return faults, *best(0, "")


def _by_turn(rows):
    rows = [(t, r or " ", " " if x is None else x) for t, r, x in rows]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def test_repairs_equal_those_of_a_full_search(spark):
    r = random.Random(5)
    conversations = {None: [(0, "user", "Hello there."), (None, "user", "a"), (None, "system", "b.")], -1: [(None, "tool", None)]}
    for c in range(150):
        sound = [(i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(r.randint(0, 9))]
        noisy = [(r.choice([None, r.randint(0, 12)]), r.choice(ROLES), r.choice(TEXTS)) for _ in range(r.randint(0, 7))]
        conversations[c] = sound + noisy
    rows = [(c, t, role, text, 1, "x") for c, turns in conversations.items() for t, role, text in turns]
    table = spark.createDataFrame(r.sample(rows, len(rows)), "conv_id long, turn int, role string, text string, place int, plan string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = {row["conv_id"]: tuple(row)[1:] for row in conversation_repairs(table, ids).collect()}
    repaired = {}
    for row in sorted(repaired_turns(table).collect(), key=lambda row: row["turn"]):
        repaired.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert got.keys() == conversations.keys()
    for c, turns in conversations.items():
        turns = _by_turn(turns)
        faults, cost, audit, after = plain_repair(tuple((role, text) for _, role, text in turns))
        numbers = {t for t, _, _ in turns if t is not None}
        illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in after).encode()).hexdigest()
        assert got[c] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                          *(faults.count(f) for f in "bdt"), illegal, cost, audit, digest)
        assert repaired.get(c, []) == list(after)


def test_long_runs_equal_single_turns():
    for symbol in ("u", "ut", "a", "?", "-", "s"):
        runs = ((symbol, 45), ("a", 1), (symbol, 7))
        single = tuple((s, 1) for s, n in runs for _ in range(n))
        assert cheapest_repair(runs) == cheapest_repair(single)
    assert len(cheapest_repair((("u", 1_000_001),))[1]) >= 1_000_001


def test_an_empty_table(spark):
    table = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert conversation_repairs(table).count() == 0
    assert repaired_turns(table).count() == 0
