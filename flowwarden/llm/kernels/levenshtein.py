"""Fuzzy lexicon lookup by intersecting the Levenshtein automata of many words with one trie.

Each word's automaton is simulated with one bit per prefix of the word and one bit vector per edit
count (Wu and Manber, 1992). The trie is traversed once for all words, and a word is pruned from a branch
as soon as its automaton has no active states. Transposing two adjacent characters counts as one edit.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowwarden.llm.kernels.arrays import expand_ranges
from flowwarden.llm.kernels.words import raw_bytes

MAX_EDITS = 2

# Any word within MAX_EDITS of a term must fit into 64 bits, one of which represents the empty prefix.
MAX_TERM_LENGTH = 63 - MAX_EDITS


def max_edits_for(term: str) -> int:
    """Return the maximum edit distance allowed for `term`.

    Short terms must match exactly, since too many other words are one edit away.
    """
    return 0 if len(term) < 4 else 1 if len(term) < 8 else MAX_EDITS


@dataclass
class _Node:
    """A trie node. `edits` is the largest edit distance allowed by any term with this prefix."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    edits: int = 0
    term: int | None = None


class LexiconTrie:
    """A trie of distinct terms, each 1 to MAX_TERM_LENGTH characters long."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"terms must have 1 to {MAX_TERM_LENGTH} characters")
        self._terms, self._root = terms, _Node()
        for term_index, term in enumerate(terms):
            node = self._root
            for character in term:
                node = node.children.setdefault(character, _Node())
                node.edits = max(node.edits, max_edits_for(term))
            node.term = term_index
        self._codes = {
            character: code
            for code, character in enumerate(sorted(set("".join(terms))), start=1)
        }
        self._reach = max(
            (len(term) + max_edits_for(term) for term in terms), default=0
        )
        self._bits = np.min_scalar_type(1 << self._reach)

    def matches(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word indices, term indices and edit distances of all matches within each term's edit limit."""
        lengths = pc.utf8_length(words).to_numpy()
        char_codes = self._letters(words, lengths)
        active = np.flatnonzero(lengths <= self._reach)
        accept_masks = (
            np.uint64(1) << np.minimum(lengths, self._reach).astype(np.uint64)
        ).astype(self._bits)
        prefix_masks = accept_masks | (accept_masks - 1)
        initial_states = np.array(
            [
                prefix_masks[active] & (2 ** (edits + 1) - 1)
                for edits in range(MAX_EDITS + 1)
            ]
        )

        results = [np.empty((3, 0), np.int64)]

        def traverse(
            node: _Node,
            active: np.ndarray,
            states: np.ndarray,
            transpositions: np.ndarray,
        ) -> None:
            if node.term is not None:
                accepts = (
                    states[: max_edits_for(self._terms[node.term]) + 1]
                    & accept_masks[active]
                    != 0
                )
                matched = np.flatnonzero(accepts[-1])
                results.append(
                    np.array(
                        [
                            active[matched],
                            np.full(len(matched), node.term),
                            accepts[:, matched].argmax(axis=0),
                        ]
                    )
                )
            active_codes = char_codes[active]
            active_prefix_masks = prefix_masks[active]
            for character, child in node.children.items():
                char_masks = np.packbits(
                    active_codes == self._codes[character], bitorder="little"
                ).view(self._bits)
                next_states, next_transpositions = _step(
                    states[: child.edits + 1], transpositions[: child.edits], char_masks
                )
                remaining = np.flatnonzero(next_states[-1] & active_prefix_masks)
                if len(remaining):
                    traverse(
                        child,
                        active[remaining],
                        next_states.take(remaining, axis=1),
                        next_transpositions.take(remaining, axis=1),
                    )

        traverse(self._root, active, initial_states, np.zeros_like(initial_states[1:]))
        return tuple(np.concatenate(results, axis=1))

    def _letters(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Encode each word as a row of character codes starting at column 1. Characters not in any term map to 0."""
        code_points = np.frombuffer(
            raw_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        code_table = np.zeros(
            max(map(ord, self._codes), default=0) + 2,
            np.min_scalar_type(len(self._codes)),
        )
        code_table[list(map(ord, self._codes))] = list(self._codes.values())
        char_codes = np.zeros((len(words), 8 * self._bits.itemsize), code_table.dtype)
        fits = lengths <= self._reach
        flat_indices = expand_ranges(
            np.flatnonzero(fits) * char_codes.shape[1] + 1, lengths[fits]
        )
        char_codes.reshape(-1)[flat_indices] = code_table.take(
            code_points[np.repeat(fits, lengths)], mode="clip"
        )
        return char_codes


def _step(
    states: np.ndarray, transpositions: np.ndarray, char_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance the automata by one character of a term; `char_masks` marks its positions in each word."""
    next_states = (states << 1) & char_masks
    next_states[1:] |= (
        states[:-1] | (states[:-1] << 1) | (transpositions & (char_masks << 1))
    )
    for edits in range(1, len(states)):
        next_states[edits] |= next_states[edits - 1] << 1
    return next_states, (states[:-1] << 2) & char_masks
