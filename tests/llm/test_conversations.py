"""The conversation audit against brute force; all turns are invented."""

import hashlib
import random
from itertools import product

import pytest

from reelrank.llm import conversations, edits

SPACES = " \t\n\x0b\f\r"


def brute_audit(turns):
    """Faults, and the cheapest of all edit strings with up to two inserts, in plain Python."""
    numbers = {t for t, _, _ in turns if t is not None}
    out = [max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, 0, 0, 0]
    kinds, seen = [], set()
    for _, role, text in turns:
        stripped = text.strip(SPACES)
        kind = 1 if not stripped else 2 if (role, text) in seen else 3 if stripped[-1] not in ".!?" else 0
        seen.add((role, text))
        kinds.append(kind)
        if kind:
            out[kind] += 1
    out.append(sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])))
    best = None
    for letters in product("KRD", repeat=len(turns)):
        for where in {(), *((i,) for i in range(len(turns) + 1)), *((i, j) for i in range(len(turns) + 1) for j in range(i, len(turns) + 1))}:
            audit = "".join("I" * where.count(i) + (letters[i] if i < len(turns) else "") for i in range(len(turns) + 1))
            cost = 5 * len(where) + sum({"K": 0, "R": 1, "D": 2}[c] + 5 * (k == 3 and c != "D") for c, k in zip(letters, kinds))
            if any(k in (1, 2) and c != "D" for c, k in zip(letters, kinds)) or (best and (cost, audit) >= best[:2]):
                continue
            said, row = [], 0
            for c in audit:
                wanted = "assistant" if said and said[-1][0][:1] == "u" else "user"
                if c == "I":
                    said.append((wanted, ""))
                    continue
                _, role, text = turns[row]
                row += 1
                if c == "R":
                    said.append((wanted, text))
                elif c == "K":
                    said.append((role, text))
            initials = "".join(r[:1] or "-" for r, _ in said)
            pairs = initials[1:] if initials[:1] == "s" else initials
            if (initials and not pairs) or pairs != "ua" * (len(pairs) // 2):
                continue
            best = cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest()
    return (*out, *best)


def invented(seed, turns):
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", "unit"]
    return [(rng.choice([None, i, i, i + 1, i + 1]), rng.choice(roles), rng.choice(["", " \n", "Yes.", "Well", f"Point {i}!", f"And {i} ", "Étude? \t"])) for i in range(turns)]


def in_order(spark, rows):
    """The rows as the audit puts them in order."""
    keyed = conversations.keyed_turns(rows)
    return keyed.orderBy(*conversations.turn_order()).collect()


@pytest.mark.parametrize("partitions", [1, 40])
def test_audit_equals_brute_force(spark, partitions):
    rows = [(c, *turn, "x") for c in range(60) for turn in invented(c, c % 6 + 1)]
    rows += [(100, 3, "user", "Same.", "x")] * 3
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, piece string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # many tasks cut conversations into pieces
    try:
        got = {r.conv_id: tuple(r)[1:] for r in conversations.audit_conversations(table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = {}
    for row in in_order(spark, table):
        expected.setdefault(row.conv_id, []).append((row.turn, row.role, row.text))
    assert got == {c: brute_audit(turns) for c, turns in expected.items()}


def test_one_long_conversation_in_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_TURNS", 50)
    rows = [(1, t, *turn[1:]) for t, turn in enumerate(invented(5, 3000))]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    (got,) = conversations.audit_conversations(table).collect()
    lane, seen = edits.with_inserts({edits.START: (0, edits.Edits())}), set()
    for _, _, role, text in rows:
        stripped = text.strip(SPACES)
        gone = not stripped or (role, text) in seen
        seen.add((role, text))
        lane = edits.after_turn(lane, role[:1], gone, not gone and stripped[-1] not in ".!?")
    cost, audit = min((cost, found.parts()) for point, (cost, found) in lane.items() if point in (edits.START, edits.ANSWERED))
    assert (got.cost, got.audit) == (cost, audit) and got.gaps == 0


def test_equal_costs_compare_by_their_letters():
    rng = random.Random(3)
    strings = [("".join(rng.choices("DIKR", k=rng.randint(0, 70)))) for _ in range(60)]
    strings += [s[: len(s) // 2] + "K" + s[len(s) // 2 :] for s in strings]
    root, nodes = edits.Edits(), []
    for string in strings:
        node = root
        for letter in string:
            node = edits.Edits(node, letter)
        nodes.append(node)
        assert node.parts() == string and edits.prefix(node, len(string) // 3).parts() == string[: len(string) // 3]
    for a, x in zip(strings, nodes):
        assert [edits.comes_first(x, y) for y in nodes] == [a < b for b in strings]


def test_wrong_hashes_change_nothing(monkeypatch):
    monkeypatch.setattr(edits, "hash_of", lambda part: 0)  # every string collides
    test_equal_costs_compare_by_their_letters()


def test_nulls_and_no_rows(spark):
    table = spark.createDataFrame([(None, None, None, "Hi."), (None, None, None, None)], "conv_id bigint, turn bigint, role string, text string")
    (row,) = conversations.audit_conversations(table).collect()
    assert (row.conv_id, row.gaps, row.blank, row.cost, row.audit) == (None, 0, 1, 4, "DD")
    assert row.repaired_sha256 == conversations.EMPTY_SHA256
    assert conversations.audit_conversations(table.limit(0)).count() == 0
