"""Pure-Python reference for repairing one conversation, using (cost, audit) pairs instead of integer weights."""

import heapq
import re
from hashlib import sha256
from itertools import pairwise

VALID_ROLE_SEQUENCE = re.compile(r"(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile(r"s?(ua)*u?")


def detect_faults(rows: list[tuple[str, str]]) -> list[str]:
    faults = []
    for i, (role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in rows[:i]:
            faults.append("duplicate")
        else:
            faults.append("" if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def find_min_cost_repair(
    rows: list[tuple[str, str]], faults: list[str]
) -> tuple[int, str, tuple]:
    """Run Dijkstra's algorithm in (cost, audit) order until a repair consumes every row with a valid role sequence."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, pos, initials, turns = heapq.heappop(queue)
        if not VALID_ROLE_PREFIX.fullmatch(initials) or (pos, initials[-1:]) in visited:
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(rows) and VALID_ROLE_SEQUENCE.fullmatch(initials):
            return cost, audit, turns
        edits = [(3, "I", role, "") for role in ("user", "assistant")]
        if pos < len(rows):
            heapq.heappush(queue, (cost + 4, audit + "D", pos + 1, initials, turns))
            if faults[pos] in ("", "truncated"):
                penalty = 3 * bool(faults[pos])
                edits += [
                    (penalty, "K", *rows[pos]),
                    *(
                        (3 + penalty, "R", role, rows[pos][1])
                        for _, _, role, _ in edits
                    ),
                ]
        for edit_cost, op, role, text in edits:
            next_state = (
                pos + (op != "I"),
                initials + (role[:1] or "?"),
                (*turns, (role, text)),
            )
            heapq.heappush(queue, (cost + edit_cost, audit + op, *next_state))


def reference_repair(rows: list[tuple]) -> tuple[tuple, tuple]:
    """Return the report row and the repaired turns for a conversation's (turn, role, text) rows."""
    filled = [(turn, role or "", text or "") for turn, role, text in rows]
    ordered = [
        row[1:]
        for row in sorted(
            filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
    ]
    turn_numbers = {turn for turn, *_ in rows} - {None}
    faults = detect_faults(ordered)
    cost, audit, turns = find_min_cost_repair(ordered, faults)
    report = (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(ordered)
        ),
        cost,
        audit,
        sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )
    return report, turns
