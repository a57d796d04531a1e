"""A suffix automaton stored in a flat array for vectorized parsing of thousands of byte strings."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8, so it is a safe sentinel for slots with no transition.
_NO_TRANSITION = 0xFF


def _build_transitions(text: bytes) -> tuple[list[dict[int, int]], int]:
    """Return the transitions and last state, using the online algorithm of Blumer et al. (1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, length, last_state = [-1], [0], 0
    for byte in text:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last_state
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if length[target] == length[state] + 1:
            suffix_link[last_state] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_link.append(suffix_link[target])
        length.append(length[state] + 1)
        suffix_link[target] = suffix_link[last_state] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_link[state]
    return transitions, last_state


def _assign_state_offsets(transitions: Sequence[dict[int, int]]) -> list[int]:
    """Assign each state a unique offset so that no transitions collide at ``offset + byte``."""
    offsets, offset, occupied_mask = [], 0, 0
    for outgoing in transitions:
        required_mask = sum(1 << byte for byte in outgoing)
        while occupied_mask & required_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        offsets.append(offset)
        offset = offset + 1
        occupied_mask = (occupied_mask | required_mask) >> 1
    return offsets


def transpose_bytes(strings: Sequence[bytes]) -> list[np.ndarray]:
    """Transpose byte strings into one array per position, omitting strings that have ended.

    The input must be sorted by length in descending order.
    """
    max_length = len(strings[0])
    columns = (
        np.array(strings, f"S{max_length}")
        .view(np.uint8)
        .reshape(-1, max_length)
        .T.copy()
    )
    ended_counts = np.cumsum(np.bincount([len(string) for string in strings]))
    return [
        column[: len(strings) - num_ended]
        for column, num_ended in zip(columns, ended_counts)
    ]


class SuffixAutomaton(NamedTuple):
    """Automaton that matches the substrings of a UTF-8 text, using memory linear in its length.

    Attributes:
        slots: Transition table. Slot ``state + byte`` holds ``target << 8 | byte`` if that
            transition exists. The start state is 0.
        stuck: A state with no outgoing transitions.
    """

    slots: np.ndarray
    stuck: int

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton for a text of up to about 1 MB."""
        transitions, last_state = _build_transitions(text)
        offsets = _assign_state_offsets(transitions)
        slots = [_NO_TRANSITION] * (offsets[-1] + 256)
        for offset, outgoing in zip(offsets, transitions):
            for byte, target in outgoing.items():
                slots[offset + byte] = offsets[target] << 8 | byte
        return cls(np.array(slots, np.uint32), offsets[last_state])

    def count_phrases(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Count the greedy longest-match phrases in each string from ``transpose_bytes``.

        A byte that does not occur in the automaton's text counts as its own phrase.
        """
        root_slots = self.slots[:256]
        restart_states = np.where(
            root_slots.astype(np.uint8) == np.arange(256), root_slots >> 8, self.stuck
        )
        states = np.full(len(columns[0]), self.stuck, np.uint32)
        phrase_counts = np.zeros(len(states), np.int32)
        for column in columns:
            transitions = self.slots.take(states[: len(column)] + column)
            is_mismatch = transitions.astype(np.uint8) != column
            phrase_counts[: len(column)] += is_mismatch
            states = np.where(
                is_mismatch, restart_states.take(column), transitions >> 8
            )
        return phrase_counts
