"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). The
DFA starts as a single state with a transition for every byte. Applying a merge (u, v) adds a
transition uv alongside every path u, v, and redirects the transitions on u to a copy of their
target state that has no transition on v.

All transitions on a token share one target state, so only each state's missing transitions are
stored. A state that rejects v also rejects every token later built by extending v to the right.
The table's columns are ordered so that those tokens directly follow v, which lets each row be
stored as a short list of ranges.
"""

from array import array
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

Merge = tuple[int, int, int]

START_STATE = 0
_NO_TOKEN = -1


def _order_columns(
    alphabet: Sequence[int], merges: Sequence[Merge], size: int
) -> tuple[list[int], list[int]]:
    """Return each token's column index and the number of columns that each merge excludes."""
    subtree_sizes = [1] * size
    columns = [0] * size
    gap_widths = []
    for left, right, merged in reversed(merges):
        columns[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        gap_widths.append(subtree_sizes[right])
    next_column = 0
    for token in alphabet:
        columns[token], next_column = next_column, next_column + subtree_sizes[token]
    for left, _, merged in merges:
        columns[merged] += columns[left]
    return columns, gap_widths[::-1]


def _index_labels(
    tokens: dict[bytes, int], size: int
) -> tuple[dict[bytes, int], list[int]]:
    """Map each label prefix to its longest matching token, and each token to the next shorter."""
    longest, shorter = {}, [_NO_TOKEN] * size
    for label, token in tokens.items():
        for end in range(1, len(label)):
            shorter[token] = longest[label[:end]] = tokens.get(
                label[:end], shorter[token]
            )
        longest[label] = token
    return longest, shorter


@dataclass(frozen=True)
class TokenAutomaton:
    """The DFA's transition table. Every state is accepting, and each word has exactly one path.

    Attributes:
        labels: The byte string of each token.
        targets: The target state of each token, or None if no merge can produce the token.
        columns: The column index of each token in the table.
        gaps: For each state, the start and end bounds of the column ranges with no transition.
        longest: For each label prefix, the longest token that the prefix starts with.
        shorter: For each token, the longest token that is a proper prefix of its label.
    """

    labels: Sequence[bytes]
    targets: list[int | None]
    columns: list[int]
    gaps: list[array]
    longest: dict[bytes, int]
    shorter: list[int]

    @classmethod
    def compile(
        cls, labels: Sequence[bytes], merges: Sequence[Merge]
    ) -> "TokenAutomaton":
        """Build the DFA by applying (left, right, merged) merge rules in priority order.

        Raises:
            ValueError: If a merge uses a token that is not yet defined, or redefines a token.
        """
        alphabet = [token for token, label in enumerate(labels) if len(label) == 1]
        columns, gap_widths = _order_columns(alphabet, merges, len(labels))
        targets = [START_STATE if len(label) == 1 else None for label in labels]
        vocab = set(alphabet)
        gaps = [array("H" if len(labels) < 2**16 else "I")]
        for (left, right, merged), width in zip(merges, gap_widths):
            if merged in vocab or not {left, right} <= vocab:
                raise ValueError(
                    f"The merge into {labels[merged]!r} is out of order or repeated"
                )
            vocab.add(merged)
            if targets[left] is None or targets[right] is None:
                continue
            row, column = gaps[targets[left]], columns[right]
            insert_idx = bisect_right(row, column)
            if insert_idx % 2 == 0:
                targets[merged] = targets[right]
                targets[left] = len(gaps)
                gap = array(row.typecode, (column, column + width))
                gaps.append(row[:insert_idx] + gap + row[insert_idx:])
        token_ids = {
            labels[token]: token
            for token, dest in enumerate(targets)
            if dest is not None
        }
        return cls(
            labels, targets, columns, gaps, *_index_labels(token_ids, len(labels))
        )

    def step(self, state: int, token: int) -> int | None:
        """Return the next state, or None if ``state`` has no transition on ``token``."""
        in_gap = bisect_right(self.gaps[state], self.columns[token]) % 2
        return None if in_gap else self.targets[token]

    def _longest_at(self, word: bytes, start: int) -> int:
        token = _NO_TOKEN
        for end in range(start + 1, len(word) + 1):
            candidate = self.longest.get(word[start:end])
            if candidate is None:
                break
            token = candidate
        return token

    def path(self, word: bytes) -> list[int]:
        """Tokenize a word by finding its path through the DFA. Every byte must be a token.

        Tries the longest match first and backtracks. Each prefix of the word has only one path,
        so no position is entered twice and the running time is linear in the word's length.
        """
        tokens: list[int] = []
        states, pos = [START_STATE], 0
        token = self._longest_at(word, 0)
        while pos < len(word):
            if token == _NO_TOKEN:
                states.pop()
                pos -= len(self.labels[tokens[-1]])
                token = self.shorter[tokens.pop()]
            elif (state := self.step(states[-1], token)) is None:
                token = self.shorter[token]
            else:
                tokens.append(token)
                states.append(state)
                pos += len(self.labels[token])
                token = self._longest_at(word, pos)
        return tokens
