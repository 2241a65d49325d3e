"""Fuzzy matching of words against a lexicon, using Levenshtein automata over a trie.

Each word has an automaton that accepts any string within a small edit distance of it. States are bit vectors (Wu and
Manber, 1992): bit i of row e is set if the input so far is within e edits of the word's first i letters. A batch of
automata traverses the trie breadth-first, and each prunes a branch as soon as no term in its subtree can match.
"""

from collections.abc import Sequence

import numpy as np

from docklake.llm.arrays import concat_ranges

WILDCARD = "*"
MAX_TERM_LETTERS = 56
# Minimum term lengths at which one and two edits are allowed, respectively.
_LETTERS_PER_EDIT = (4, 8)
_WORD_BATCH_SIZE = 2048


def allowed_edits(term: str) -> int:
    """Return the term's maximum edit distance (insertions, deletions, substitutions and adjacent transpositions)."""
    return sum(
        len(term.removesuffix(WILDCARD)) >= min_length
        for min_length in _LETTERS_PER_EDIT
    )


class Trie:
    """A trie of lexicon terms. A term ending in :data:`WILDCARD` is a stem and matches with any suffix."""

    def __init__(self, terms: Sequence[str]) -> None:
        literals = [term.removesuffix(WILDCARD) for term in terms]
        if not all(0 < len(literal) <= MAX_TERM_LETTERS for literal in literals):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LETTERS} letters")
        # Order nodes by depth, then lexicographically, so that each node's children are contiguous.
        prefixes = {
            literal[:length]
            for literal in literals
            for length in range(len(literal) + 1)
        } | {""}
        paths = sorted(prefixes, key=lambda path: (len(path), path))
        node_by_path = {path: node for node, path in enumerate(paths)}
        parents = [node_by_path[path[:-1]] for path in paths[1:]]
        self._first_child = np.searchsorted(parents, np.arange(len(paths) + 1)) + 1
        self._alphabet, self._letter = np.unique(
            [ord(path[-1:] or " ") for path in paths], return_inverse=True
        )
        self._width = len(paths[-1]) + len(_LETTERS_PER_EDIT) + 1
        self._edits = np.array([allowed_edits(path) for path in paths])
        self._edits_below = np.zeros(len(paths), np.int64)
        self._word_term, self._stem_term = np.full((2, len(paths)), -1)
        self._terms = len(terms)
        for term_id, (term, literal) in reversed(list(enumerate(zip(terms, literals)))):
            (self._word_term if term == literal else self._stem_term)[
                node_by_path[literal]
            ] = term_id
            path_nodes = [
                node_by_path[literal[:length]] for length in range(len(literal) + 1)
            ]
            self._edits_below[path_nodes] = np.maximum(
                self._edits_below[path_nodes], allowed_edits(term)
            )

    def closest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if none) and edit distance. Ties go to the earlier term."""
        scale = self._terms + 1
        best = np.full(len(words), (len(_LETTERS_PER_EDIT) + 1) * scale - 1)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            for word_ids, term_ids, edits in self._accepted(
                words[start : start + _WORD_BATCH_SIZE]
            ):
                np.minimum.at(best, start + word_ids, edits * scale + term_ids)
        edits, best_term_ids = np.divmod(best, scale)
        return np.where(best_term_ids < self._terms, best_term_ids, -1), edits

    def _accepted(
        self, words: Sequence[str]
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        # Truncation is safe: no term can reach letters beyond the width, and a word that long matches only stems.
        code_points = (
            np.array(words, f"U{self._width}").view(np.uint32).reshape(len(words), -1)
        )
        final_bit = np.uint64(1) << np.count_nonzero(code_points, axis=1).astype(
            np.uint64
        )
        position_bits = np.uint64(2) << np.arange(self._width, dtype=np.uint64)
        match_masks = np.column_stack(
            [(code_points == letter) @ position_bits for letter in self._alphabet]
        )

        word_ids = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        matches = []
        edit_levels = np.arange(len(_LETTERS_PER_EDIT) + 1, dtype=np.uint64)[:, None]
        states = ((np.uint64(2) << edit_levels) - 1) & (2 * final_bit - 1)
        swap_states = np.zeros_like(states[1:])
        while len(word_ids):
            child_counts = self._first_child[nodes + 1] - self._first_child[nodes]
            word_ids = np.repeat(word_ids, child_counts)
            nodes = concat_ranges(self._first_child[nodes], child_counts)
            states = np.repeat(states, child_counts, axis=1)
            swap_states = np.repeat(swap_states, child_counts, axis=1)
            states, swap_states = _advance_states(
                states, swap_states, match_masks[word_ids, self._letter[nodes]]
            )
            states &= 2 * final_bit[word_ids] - 1
            active = np.flatnonzero(
                states[self._edits_below[nodes], np.arange(len(nodes))]
            )
            word_ids = word_ids[active]
            nodes = nodes[active]
            states = states[:, active]
            swap_states = swap_states[:, active]
            for term_by_node, accepting in (
                (self._word_term, states & final_bit[word_ids]),
                (self._stem_term, states),
            ):
                edits = (accepting == 0).sum(axis=0)
                is_match = (term_by_node[nodes] >= 0) & (edits <= self._edits[nodes])
                matches.append(
                    (word_ids[is_match], term_by_node[nodes[is_match]], edits[is_match])
                )
        return matches


def _advance_states(
    states: np.ndarray, swap_states: np.ndarray, match_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Consume one letter, whose positions are set in ``match_masks``. ``swap_states`` tracks pending transpositions."""
    next_states = states << 1 & match_masks
    next_states[1:] |= states[:-1] | states[:-1] << 1 | swap_states & match_masks << 1
    for edits in range(1, len(next_states)):
        next_states[edits] |= next_states[edits - 1] << 1
    return next_states, states[:-1] << 2 & match_masks
