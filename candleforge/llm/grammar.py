"""A weighted grammar of word classes: small transducers composed into one machine that reads clauses."""

from __future__ import annotations

from dataclasses import dataclass, field

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)


@dataclass(frozen=True)
class Transducer:
    """Moves between states by word class, and weighs the insults and threats that it reads on the way.

    ``moves[state, kind]`` is the next state, ``fall[state]`` the one for any other word (default: stay), and
    ``weights[state, kind]`` the factor put on a word of that class (default 1).
    """

    moves: dict[tuple[int, int], int]
    weights: dict[tuple[int, int], float]
    fall: dict[int, int] = field(default_factory=dict)

    def step(self, state: int, kind: int) -> tuple[int, float]:
        return self.moves.get((state, kind), self.fall.get(state, state)), self.weights.get((state, kind), 1.0)


#: "you ... idiot" weighs more than an insult without a target; a threat counts only with a target before it.
AIMED = Transducer({(0, TARGET): 1}, {(1, INSULT): 1.25, (0, THREAT): 0.0})
#: "not an idiot": an insult up to three words after a negation weighs half, a threat nothing.
NEGATED = Transducer({(s, NEGATION): 1 for s in range(4)}, {(s, k): w for s in (1, 2, 3) for k, w in ((INSULT, 0.5), (THREAT, 0.0))}, {1: 2, 2: 3, 3: 0})
#: "she said ... idiot": what others said weighs less.
REPORTED = Transducer({(0, REPORT): 1}, {(1, INSULT): 0.7, (1, THREAT): 0.3})


class Composed:
    """Several transducers that read the same words; their weights multiply. States are made when first reached."""

    def __init__(self, *parts: Transducer) -> None:
        self.parts = parts
        self.start = (0,) * len(parts)
        self.known: dict[tuple[tuple[int, ...], int], tuple[tuple[int, ...], float]] = {}

    def step(self, state: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], float]:
        if (found := self.known.get((state, kind))) is None:
            moved = [part.step(s, kind) for part, s in zip(self.parts, state, strict=True)]
            weight = 1.0
            for _, w in moved:
                weight *= w
            found = self.known[state, kind] = tuple(s for s, _ in moved), weight
        return found

    def score(self, clause: list[tuple[int, float]]) -> float:
        """The sum of a clause's insults and threats, each (class, own weight) put through the machine."""
        state, total = self.start, 0.0
        for kind, own in clause:
            state, weight = self.step(state, kind)
            if own:
                total += own * weight
        return total
