"""Many regular expressions in one deterministic automaton over bytes.

The rules are read with Python's own pattern parser, joined into one
nondeterministic automaton that may start a match at every byte, turned into
a deterministic one by subset construction and minimised.  The result is a
transition array, so many stretches of text advance together, one numpy step
per byte position.
"""

from __future__ import annotations

from re import _constants as kinds
from re import _parser as patterns

import numpy as np

LANES = 1 << 12  # the states of one step then stay in the processor's cache


class Automaton:
    """Finds where any of ``rules`` (name -> pattern) ends, in one pass over bytes.

    Patterns are made of ASCII characters, classes, groups, alternatives and
    repeats.  None may match a line break: lines are then independent.
    """

    def __init__(self, rules: dict[str, str]) -> None:
        self.names = list(rules)
        self._steps: list[list[tuple[frozenset[int], int]]] = []
        self._free: list[list[int]] = []
        first = self._state()
        ends = {}
        for place, pattern in enumerate(rules.values()):
            start = self._state()
            self._free[first].append(start)
            ends[self._build(patterns.parse(pattern), start)] = 1 << place
        self._determine(first, ends)

    def _state(self) -> int:
        self._steps.append([])
        self._free.append([])
        return len(self._steps) - 1

    def _build(self, parsed, state: int) -> int:
        """Add the states of a parsed pattern after ``state``; returns its last state."""
        for kind, value in parsed:
            if kind in (kinds.LITERAL, kinds.IN):
                after = self._state()
                self._steps[state].append((self._bytes(kind, value), after))
                state = after
            elif kind is kinds.SUBPATTERN:
                state = self._build(value[-1], state)
            elif kind is kinds.BRANCH:
                after = self._state()
                for option in value[1]:
                    self._free[self._build(option, state)].append(after)
                state = after
            elif kind is kinds.MAX_REPEAT:
                least, most, part = value
                for _ in range(least):
                    state = self._build(part, state)
                if most is kinds.MAXREPEAT:
                    loop = self._state()
                    self._free[state].append(loop)
                    self._free[self._build(part, loop)].append(loop)
                    state = loop
                else:
                    after = self._state()
                    self._free[state].append(after)
                    for _ in range(most - least):
                        state = self._build(part, state)
                        self._free[state].append(after)
                    state = after
            else:
                raise ValueError(f"a rule may not use {kind}")
        return state

    @staticmethod
    def _bytes(kind, value) -> frozenset[int]:
        found: set[int] = set()
        for part, x in [(kind, value)] if kind is kinds.LITERAL else value:
            if part is kinds.LITERAL:
                found.add(x)
            elif part is kinds.RANGE:
                found.update(range(x[0], x[1] + 1))
            else:
                raise ValueError(f"a rule may not use {part} in a class")
        if max(found) > 127 or 10 in found:
            raise ValueError("rules match ASCII characters within a line")
        return frozenset(found)

    def _reach(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            new = [s for s in self._free[todo.pop()] if s not in seen]
            seen.update(new)
            todo += new
        return frozenset(seen)

    def _determine(self, first: int, ends: dict[int, int]) -> None:
        sets = {s for step in self._steps for s, _ in step}
        same: dict[tuple, int] = {}
        self.byte_class = np.array([same.setdefault(tuple(b in s for s in sets), len(same)) for b in range(256)], np.uint8)
        sample = [int(np.flatnonzero(self.byte_class == c)[0]) for c in range(len(same))]
        start = self._reach([first])
        number, todo, table = {start: 0}, [start], []
        while todo:
            here = todo.pop(0)
            row = []
            for b in sample:
                there = self._reach({t for s in here for allowed, t in self._steps[s] if b in allowed} | {first})
                if there not in number:
                    number[there] = len(number)
                    todo.append(there)
                row.append(number[there])
            table.append(row)
        moves = np.array(table)
        found = np.array([sum(ends.get(s, 0) for s in group) for group in number])
        self._minimise(moves, found)

    def _minimise(self, moves: np.ndarray, found: np.ndarray) -> None:
        """Merge states that no continuation tells apart: split classes until they are stable."""
        block = np.unique(found, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([block, block[moves]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == block.max():
                break
            block = finer
        one = np.unique(block, return_index=True)[1]
        last = np.argsort(found[one] > 0, kind="stable")  # states in which a rule ends come last
        one, block = one[last], np.argsort(last)[block]
        width = moves.shape[1]
        self.ending = int((found[one] == 0).sum()) * width
        self.moves = (block[moves[one]] * width).astype(np.intp).ravel()  # states are numbered by their row's place
        self.start = np.intp(block[0] * width)
        self.found = np.repeat(found[one], width)

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions at which rules end, and which (bit i for rule i).

        The data is cut into lanes that advance together from the start state.
        Where the previous lane ended in another state, the lane is run again
        from that one until it meets its earlier course, so a match may span
        any number of lanes.
        """
        steps = max(1, -(-len(data) // LANES))
        lanes = -(-len(data) // steps)
        classes = np.zeros(lanes * steps, np.uint8)
        classes[:len(data)] = self.byte_class[data]
        classes = np.ascontiguousarray(classes.reshape(lanes, steps).T)
        course = np.empty((steps, lanes), np.int32)
        state = np.full(lanes, self.start)
        for i in range(steps):
            state = self.moves.take(state + classes[i])
            course[i] = state
        began = np.full(lanes, self.start)
        while lanes:
            due = np.concatenate([[self.start], course[-1, :-1]]).astype(np.intp)
            again = np.flatnonzero(due != began)
            if not len(again):
                break
            began = due
            state = due[again]
            for i in range(steps):
                state = self.moves[state + classes[i, again]]
                new = state != course[i, again]
                again, state = again[new], state[new]
                if not len(again):
                    break
                course[i, again] = state
        step, lane = np.nonzero(course >= self.ending)
        at = lane * steps + step
        order = np.argsort(at)
        order = order[at[order] < len(data)]
        return at[order], self.found[course[step[order], lane[order]]]
