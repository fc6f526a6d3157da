"""Model the edits that turn a sequence of rows into a valid conversation as a graph for ``find_shortest_paths``.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs. Each row is
represented only by its two-character *shape*: its role initial and its defect code.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from tillhouse.llm.cheapest_paths import Edge, find_shortest_paths

BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
SOUND = "-"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, CLOSED = range(5)

_OPEN_STATES = range(CLOSED)
_STATE_AFTER_ROLE = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
_MISSING_TURNS_AT_END = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
# Map the edit codes (Delete, Insert, Keep, Rerole) to and from digits, preserving their alphabetical order.
_AS_DIGITS = str.maketrans("DIKR", "1234")
_AS_LETTERS = str.maketrans("1234", "DIKR")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated row. Keeping a row otherwise costs 0."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost at least 1, and the surcharge at least 0"
            )


def _get_expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


class TurnEditor:
    """Finds the minimum-cost edits for a conversation chunk, and the states at a long conversation's chunk boundaries."""

    def __init__(self, costs: EditCosts) -> None:
        defects = BLANK, DUPLICATE, TRUNCATED, SOUND
        self._rows = {
            (role, defect): list(self._edges(costs, role, defect))
            for role in "sua?"
            for defect in defects
        }
        self._closing = [
            Edge(
                state,
                CLOSED,
                num_missing * costs.insert,
                ("I" * num_missing).translate(_AS_DIGITS),
            )
            for state, num_missing in _MISSING_TURNS_AT_END.items()
        ]

    @staticmethod
    def _edges(costs: EditCosts, role_code: str, defect: str) -> Iterator[Edge]:
        """Yield an edge per possible edit of a row. Inserts attach to the next retained row, which needs at most one."""
        for state in _OPEN_STATES:
            yield Edge(state, state, costs.delete, "D".translate(_AS_DIGITS))
            if defect in (BLANK, DUPLICATE):
                continue
            for prefix, row_state in (
                ("", state),
                ("I", _STATE_AFTER_ROLE[_get_expected_role(state)[0]]),
            ):
                expected_code = _get_expected_role(row_state)[0]
                cost = (
                    len(prefix) * costs.insert + (defect == TRUNCATED) * costs.truncated
                )
                yield Edge(
                    state,
                    _STATE_AFTER_ROLE[expected_code],
                    cost + costs.rerole,
                    f"{prefix}R".translate(_AS_DIGITS),
                )
                if role_code == expected_code or (role_code, row_state) == ("s", START):
                    yield Edge(
                        state,
                        _STATE_AFTER_ROLE[role_code],
                        cost,
                        f"{prefix}K".translate(_AS_DIGITS),
                    )

    def _layers(self, shape: str) -> list[list[Edge]]:
        return [self._rows[row] for row in zip(shape[::2], shape[1::2])]

    def repair(self, shape: str, source: int, target: int) -> dict[str, object]:
        """Return the ``cost``, edit script (``audit``) and ``turns`` of the shortest path between two states.

        Each turn has its source ``row`` index (None if inserted) and its new ``role`` (None if unchanged).
        """
        layers = self._layers(shape) + [self._closing] * (target == CLOSED)
        cost, digits = find_shortest_paths(layers, target)[source]
        edit_script = digits.translate(_AS_LETTERS)
        turns = []
        row_idx = 0
        state = source
        for edit in edit_script:
            if edit != "D":
                role = None if edit == "K" else _get_expected_role(state)
                turns.append({"row": None if edit == "I" else row_idx, "role": role})
                state = _STATE_AFTER_ROLE[role[0] if role else shape[2 * row_idx]]
            row_idx += edit != "I"
        return {"cost": cost, "audit": edit_script, "turns": turns}

    def crossings(self, shape: str) -> list[Edge]:
        """Collapse a chunk into one layer: the shortest path between each pair of states, labelled by edit script rank.

        Every script ends with the chunk's last row, so none is a prefix of another and later chunks cannot alter ranks.
        """
        layers = self._layers(shape)
        paths_by_target = {
            target: find_shortest_paths(layers, target) for target in _OPEN_STATES
        }
        edges = []
        for source in _OPEN_STATES:
            ranked = sorted(
                (*reversed(paths[source]), target)
                for target, paths in paths_by_target.items()
                if source in paths
            )
            edges += [
                Edge(source, target, cost, str(rank))
                for rank, (_, cost, target) in enumerate(ranked, start=1)
            ]
        return edges

    def route(self, chunks: Sequence[Sequence[Edge]]) -> list[int]:
        """Return the entry state of each conversation chunk in the minimum-cost repair, followed by ``CLOSED``."""
        _, ranks = find_shortest_paths([*chunks, self._closing], CLOSED)[START]
        states = [START]
        for edges, rank in zip(chunks[:-1], ranks):
            states.append(
                next(
                    edge.target
                    for edge in edges
                    if (edge.source, edge.label) == (states[-1], rank)
                )
            )
        return [*states, CLOSED]
