"""Shortest paths through a layered graph, with the cost and the tie-breaker packed into one integer.

A path's weight is an octal number. The high digits hold the cost. The low digits are a fixed-width field holding the
path's labels, left-aligned and padded with zeros, which sort before every label. The minimum of two weights therefore
selects the lower cost and breaks ties lexicographically by label. The minimum weight encodes the full result, so no
backpointers are needed.
"""

from collections.abc import Sequence
from typing import NamedTuple

_DIGIT_BITS = 3


class Edge(NamedTuple):
    """A transition from a state in one layer to a state in the next. ``label`` is a string of the digits 1 to 7."""

    source: int
    target: int
    cost: int
    label: str


def find_shortest_paths(
    layers: Sequence[Sequence[Edge]], end: int
) -> dict[int, tuple[int, str]]:
    """Return the minimum cost and path labels for each start state that reaches ``end``, breaking ties by label."""
    label_width = sum(max(len(edge.label) for edge in layer) for layer in layers)
    label_bits = _DIGIT_BITS * label_width
    label_mask, weights = (1 << label_bits) - 1, {end: 0}
    for layer in reversed(layers):
        source_weights: dict[int, int] = {}
        for source, target, cost, label in layer:
            if (target_weight := weights.get(target)) is not None:
                # Prepend the edge's label, shifting the existing labels right into the padding.
                shift = _DIGIT_BITS * len(label)
                tail = target_weight & label_mask
                head = (cost << shift | int(label or "0", 8)) << (label_bits - shift)
                weight = head + (target_weight - tail) + (tail >> shift)
                source_weights[source] = min(weight, source_weights.get(source, weight))
        weights = source_weights
    return {
        state: (weight >> label_bits, f"{weight & label_mask:o}".rstrip("0"))
        for state, weight in weights.items()
    }
