"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Collection, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A state transition: the next state, the output symbol and a weight."""

    state: Hashable
    output: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed by state id and input symbol. The initial state is 0."""

    arcs: list[dict[Hashable, Arc]]

    @classmethod
    def from_rule(
        cls,
        rule: Callable[[Hashable, Hashable], Arc],
        start: Hashable,
        alphabet: Collection,
    ) -> "Transducer":
        """Build a transducer from ``rule(state, symbol)`` over all states reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        while len(arcs) < len(states):
            row = {symbol: rule(states[len(arcs)], symbol) for symbol in alphabet}
            for arc in row.values():
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            arcs.append(
                {
                    symbol: arc._replace(state=state_ids[arc.state])
                    for symbol, arc in row.items()
                }
            )
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other`` and multiplies weights."""

        def composed_transition(states: tuple[int, int], symbol: Hashable) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer.from_rule(composed_transition, (0, 0), self.arcs[0].keys())

    def run(self, symbols: Iterable[Hashable]) -> Iterator[Arc]:
        """Yield the arc taken for each input symbol."""
        state = 0
        for symbol in symbols:
            arc = self.arcs[state][symbol]
            state = arc.state
            yield arc
