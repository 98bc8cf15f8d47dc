"""Compile regular expressions into a single minimal, array-backed DFA over bytes."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from re import _parser

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is safe as a delimiter between texts.
BOUNDARY_BYTE = 0xFF
ALL_BYTES = frozenset(range(BOUNDARY_BYTE))
CHARACTER_CLASSES = {"DIGIT": rb"\d", "SPACE": rb"\s", "WORD": rb"\w"}
MAX_STATES = 50_000
START_STATE = 0
# A scan splits its input into lanes of this length and advances all of them in one vectorized step.
LANE_BYTES = 509


@dataclass(frozen=True)
class _Fragment:
    """A subpattern: its first and last position sets, and whether it matches the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


def _to_byte_set(opcode: str, value) -> frozenset[int]:
    """Return the bytes matched by one member of a character class."""
    if opcode == "CATEGORY":
        name = str(value).removeprefix("CATEGORY_")
        members = frozenset(
            b"".join(
                re.findall(
                    CHARACTER_CLASSES[name.removeprefix("NOT_")], bytes(range(128))
                )
            )
        )
        return ALL_BYTES - members if name.startswith("NOT_") else members
    return frozenset(range(value[0], value[1] + 1) if opcode == "RANGE" else [value])


@dataclass
class _GlushkovAutomaton:
    """A Glushkov NFA: one state per literal or character class in the patterns, with no epsilon transitions."""

    backwards: bool
    accepts: list[frozenset[int]] = field(default_factory=list)
    follow: list[set[int]] = field(default_factory=list)

    def add(self, pattern: str) -> _Fragment:
        parsed = _parser.parse(pattern.encode("ascii"))
        return self._sequence(parsed, parsed.state.flags)

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in left.last:
            self.follow[position] |= right.first
        first = left.first | right.first if left.optional else left.first
        last = left.last | right.last if right.optional else right.last
        return _Fragment(first, last, left.optional and right.optional)

    def _sequence(self, items, flags: int) -> _Fragment:
        fragments = [self._item(str(opcode), value, flags) for opcode, value in items]
        return reduce(
            self._then,
            reversed(fragments) if self.backwards else fragments,
            _Fragment(),
        )

    def _one_of(self, members, flags: int) -> _Fragment:
        byte_set = frozenset().union(
            *(
                _to_byte_set(str(opcode), value)
                for opcode, value in members
                if str(opcode) != "NEGATE"
            )
        )
        if flags & re.IGNORECASE:
            byte_set |= frozenset(bytes(byte_set).swapcase())
        self.accepts.append(
            ALL_BYTES - byte_set
            if str(members[0][0]) == "NEGATE"
            else ALL_BYTES & byte_set
        )
        self.follow.append(set())
        position = frozenset([len(self.follow) - 1])
        return _Fragment(position, position, False)

    def _repeat(self, min_count: int, max_count: int, items, flags: int) -> _Fragment:
        tail = _Fragment()
        is_unbounded = max_count == _parser.MAXREPEAT
        for _ in range(1 if is_unbounded else max_count - min_count):
            body = self._sequence(items, flags)
            tail = self._then(
                body, _Fragment(body.first, body.last) if is_unbounded else tail
            )
            tail = _Fragment(tail.first, tail.last)
        return reduce(
            self._then,
            [*(self._sequence(items, flags) for _ in range(min_count)), tail],
        )

    def _item(self, opcode: str, value, flags: int) -> _Fragment:
        match opcode:
            case "LITERAL":
                return self._one_of([(opcode, value)], flags)
            case "NOT_LITERAL":
                return self._one_of([("NEGATE", None), ("LITERAL", value)], flags)
            case "ANY":
                return self._one_of(
                    [
                        ("NEGATE", None),
                        ("LITERAL", BOUNDARY_BYTE if flags & re.DOTALL else 10),
                    ],
                    flags,
                )
            case "IN":
                return self._one_of(value, flags)
            case "SUBPATTERN":
                _, added_flags, removed_flags, items = value
                return self._sequence(items, (flags | added_flags) & ~removed_flags)
            case "BRANCH":
                branches = [self._sequence(items, flags) for items in value[1]]
                first, last = (
                    frozenset().union(*(getattr(branch, attr) for branch in branches))
                    for attr in ("first", "last")
                )
                return _Fragment(
                    first, last, any(branch.optional for branch in branches)
                )
            case "MAX_REPEAT":
                return self._repeat(*value, flags)
        raise ValueError(
            f"{opcode} is not supported: no anchors, look-arounds, lazy repeats or back references"
        )


def _determinise(
    nfa: _GlushkovAutomaton, patterns: Sequence[_Fragment], anywhere: bool
) -> list[np.ndarray]:
    """Run subset construction and return the byte classes, the transition table and each state's accepted patterns."""
    positions_by_byte = [
        frozenset(p for p, byte_set in enumerate(nfa.accepts) if b in byte_set)
        for b in range(256)
    ]
    class_ids = {
        positions: class_id
        for class_id, positions in enumerate(dict.fromkeys(positions_by_byte))
    }
    first = frozenset().union(*(pattern.first for pattern in patterns))
    states: list[frozenset[int] | None] = [None]
    state_ids, transitions = {None: START_STATE}, []
    for state in states:
        successors = (first if anywhere or state is None else frozenset()).union(
            *(nfa.follow[p] for p in state or ())
        )
        targets = [successors & positions for positions in class_ids]
        for target in targets:
            if state_ids.setdefault(target, len(states)) == len(states):
                states.append(target)
        if len(states) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; write long counted repeats with +"
            )
        transitions.append([state_ids[target] for target in targets])
    accepting = [
        [
            pattern.optional if state is None else bool(state & pattern.last)
            for pattern in patterns
        ]
        for state in states
    ]
    return [
        np.array([class_ids[positions] for positions in positions_by_byte]),
        np.array(transitions),
        np.array(accepting),
    ]


def _find_equivalent_states(
    transitions: np.ndarray, accepting: np.ndarray
) -> np.ndarray:
    """Map each state to the lowest-numbered equivalent state, using Moore's partition refinement."""
    representatives = np.zeros(len(transitions), np.int64)
    while True:
        signatures = np.column_stack([accepting, representatives[transitions]])
        _, first_indices, group_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if (first_indices[group_ids] == representatives).all():
            return representatives
        representatives = first_indices[group_ids]


@dataclass(frozen=True)
class Dfa:
    """A DFA where ``moves[state, byte]`` is the next state and ``accepting[state, n]`` marks a match of pattern n."""

    moves: np.ndarray
    accepting: np.ndarray

    @classmethod
    def compile(
        cls, patterns: Sequence[str], *, anywhere: bool = False, backwards: bool = False
    ) -> "Dfa":
        """Compile ASCII ``patterns`` in Python regex syntax into a minimal DFA.

        Matches are anchored at the start of the input unless ``anywhere`` is set. With ``backwards``
        the DFA matches reversed input. A negated class or a dot matches a single byte, so it consumes
        non-ASCII characters one byte at a time.
        """
        nfa = _GlushkovAutomaton(backwards)
        byte_class, transitions, accepting = _determinise(
            nfa, list(map(nfa.add, patterns)), anywhere
        )
        representatives, state_ids = np.unique(
            _find_equivalent_states(transitions, accepting), return_inverse=True
        )
        return cls(
            np.ascontiguousarray(
                state_ids[transitions[representatives]][:, byte_class], np.int32
            ),
            accepting[representatives],
        )

    @cached_property
    def _live(self) -> list[bool]:
        """Per-state flags that are False only for the dead state, which can never reach a match."""
        return (
            (self.moves != np.arange(len(self.moves))[:, None]).any(axis=1)
            | self.accepting.any(axis=1)
        ).tolist()

    @cached_property
    def _final(self) -> list[bool]:
        return self.accepting.any(axis=1).tolist()

    def ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offset of every match that begins at ``start``, in ascending order."""
        state = START_STATE
        transitions = memoryview(self.moves)
        is_live = self._live
        is_final = self._final
        for position in range(start, len(data) + 1):
            if is_final[state]:
                yield position
            if (
                position == len(data)
                or not is_live[state := transitions[state, data[position]]]
            ):
                return

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte, equivalent to a sequential left-to-right scan.

        All lanes are scanned in parallel from the start state. If the previous lane ended in a different
        state, a lane is rescanned from that state until both scans converge, usually within a byte or two.
        """
        lanes = (
            np.pad(data, (0, -len(data) % LANE_BYTES))
            .reshape(-1, LANE_BYTES)
            .T.astype(np.int32, order="C")
        )
        state = np.full(lanes.shape[1], START_STATE, np.int32)
        table = self.moves.ravel()
        for step in lanes:
            state = step[:] = table.take((state << 8) | step)
        states = lanes.T.ravel()[: len(data)]
        lane_starts = np.arange(LANE_BYTES, len(data), LANE_BYTES)
        transitions = memoryview(self.moves)
        text = data.tobytes()
        states_view = memoryview(states)
        for offset in lane_starts[
            self.moves[states[lane_starts - 1], data[lane_starts]]
            != states[lane_starts]
        ].tolist():
            while (
                offset < len(text)
                and (next_state := transitions[states_view[offset - 1], text[offset]])
                != states_view[offset]
            ):
                states_view[offset] = next_state
                offset += 1
        return states
