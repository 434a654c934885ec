"""Cheapest edits that turn a sequence of speakers into a proper dialogue.

A proper dialogue is empty, or an optional system turn and then pairs of user and
assistant turns.  The dynamic programme keeps, for each point that a dialogue can be at,
the cheapest edits so far.  Edit strings are persistent: a string is a node that points at
the string without its last part, so states share their prefixes.  Nodes also know
ancestors at distances of powers of two and a rolling hash, which find the first
difference of two strings in logarithmic time when costs tie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

BASE, PRIME = 1_000_003, (1 << 61) - 1
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5

#: Points of a dialogue: nothing said, after the system turn, after a user turn, after an assistant turn.
START, BRIEFED, ASKED, ANSWERED = range(4)
#: Who speaks next at each point, and the point after that.
NEXT = {START: ("user", ASKED), BRIEFED: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}


class Edits:
    """A string of edits: one more part after the string ``above[0]``.

    ``above[k]`` is the ancestor ``2 ** k`` parts earlier, for the powers that divide the
    string's length: two on average, and enough to reach any prefix in few steps.
    """

    __slots__ = ("part", "length", "hash", "above")

    def __init__(self, before: Edits | None = None, part: str = ""):
        self.part, self.above = part, ()
        if before is None:
            self.length = self.hash = 0
            return
        self.length = before.length + 1
        self.hash = (before.hash * BASE + hash_of(part)) % PRIME
        above = [before]
        while self.length % (1 << len(above)) == 0:
            above.append(above[-1].above[len(above) - 1])
        self.above = tuple(above)

    def parts(self, after: int = 0) -> str:
        """The text of all parts after the first ``after``."""
        found, node = [], self
        while node.length > after:
            found.append(node.part)
            node = node.above[0]
        return "".join(reversed(found))


def hash_of(part: str) -> int:
    return ord(part) if len(part) == 1 else int.from_bytes(part.encode(), "big") % PRIME


def prefix(node: Edits, length: int) -> Edits:
    """The first ``length`` parts."""
    while node.length > length:
        k = min(len(node.above), (node.length - length).bit_length()) - 1
        node = node.above[k]
    return node


def first_difference(a: Edits, b: Edits) -> tuple[Edits, Edits] | None:
    """The shortest prefixes of two strings of equal length that differ, or none."""
    found = None
    while a.hash != b.hash:
        k = next((k for k in range(len(a.above) - 1, -1, -1) if a.above[k].hash != b.above[k].hash), None)
        if k is None:
            found, a, b = (a, b), a.above[0], b.above[0]
            break
        a, b = a.above[k], b.above[k]
    # Equal hashes are no proof: compare the parts back to the prefix that both share.
    while a is not b:
        if a.part != b.part:
            found = a, b
        a, b = a.above[0], b.above[0]
    return found


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether the text of ``a`` sorts before that of ``b``."""
    length = min(a.length, b.length)
    found = first_difference(prefix(a, length), prefix(b, length))
    if found is None:
        return a.length < b.length
    x, y = found
    if x.part.startswith(y.part) or y.part.startswith(x.part):
        return a.parts(x.length - 1) < b.parts(x.length - 1)
    return x.part < y.part


Lane = dict[int, tuple[int, Edits]]


def offer(lane: Lane, point: int, cost: int, before: Edits, part: str) -> None:
    """Keep the cheaper edits at ``point``; of equally cheap ones the first in the alphabet."""
    known = lane.get(point)
    if known is None or cost < known[0]:
        lane[point] = cost, Edits(before, part)
    elif cost == known[0] and comes_first(new := Edits(before, part), known[1]):
        lane[point] = cost, new


def with_inserts(lane: Lane) -> Lane:
    """The lane once missing turns may have been inserted; more than two in a row never pay."""
    for point in (START, BRIEFED, ANSWERED, ASKED):
        if point in lane:
            cost, edits = lane[point]
            offer(lane, NEXT[point][1], cost + INSERT, edits, "I")
    return lane


def after_turn(lane: Lane, speaker: str, must_go: bool, truncated: bool) -> Lane:
    """The lane after one more turn, by the initial of its role."""
    out: Lane = {}
    for point, (cost, edits) in lane.items():
        offer(out, point, cost + DELETE, edits, "D")
        if must_go:
            continue
        own = cost + TRUNCATED * truncated
        role, following = NEXT[point]
        if speaker == role[0]:
            offer(out, following, own, edits, "K")
        else:
            offer(out, following, own + REROLE, edits, "R")
        if point == START and speaker == "s":
            offer(out, BRIEFED, own, edits, "K")
    return with_inserts(out)


def join_pieces(pieces: Iterable[list[dict]]) -> tuple[int, str]:
    """Cost and text of the cheapest edits over pieces that follow one another.

    Each piece lists the cheapest edits ``(start, stop, cost, edits)`` between any two points.
    """
    lane = {START: (0, Edits())}
    for piece in pieces:
        out: Lane = {}
        for way in piece:
            if way["start"] in lane:
                cost, edits = lane[way["start"]]
                offer(out, way["stop"], cost + way["cost"], edits, way["edits"])
        lane = out
    best: Lane = {}
    for point in (START, ANSWERED):
        if point in lane:
            offer(best, START, *lane[point], "")
    cost, edits = best[START]
    return cost, edits.parts()


def apply_edits(turns: Iterable[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """The repaired ``(role, text)`` turns, one after the other."""
    point, at = START, 0
    turns = iter(turns)
    while True:
        while edits[at : at + 1] == "I":
            role, point = NEXT[point]
            yield role, ""
            at += 1
        turn = next(turns, None)
        if turn is None:
            return
        edit, at = edits[at], at + 1
        if edit == "K" and point == START and turn[0].startswith("s"):
            point = BRIEFED
            yield turn
        elif edit != "D":
            role, point = NEXT[point]
            yield turn if edit == "K" else (role, turn[1])
