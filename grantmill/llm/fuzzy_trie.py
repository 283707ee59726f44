"""Fuzzy lexicon lookup using a trie and Levenshtein automata.

Each query word has a Levenshtein automaton that accepts strings within a bounded edit distance.
Traversing it together with the lexicon trie prunes branches with no active states. See Schulz
and Mihov, "Fast string correction with Levenshtein automata" (2002), and, for the bitmask state
encoding, Wu and Manber, "Fast text searching allowing errors" (1992).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grantmill.llm.batches import concat_ranges

# Minimum term lengths at which one and two edits are allowed, respectively.
EDIT_LENGTHS = (5, 9)
# State masks use one bit per word prefix and must fit in 64 bits. Longer terms must match exactly.
MAX_FUZZY_TERM_LENGTH = 60

_WORDS_PER_BATCH = 2048


def allowed_edits(term: str) -> int:
    return sum(length <= len(term) <= MAX_FUZZY_TERM_LENGTH for length in EDIT_LENGTHS)


class LexiconTrie:
    """Array-backed trie. Nodes are numbered breadth-first, so a node's children are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(terms):
            raise ValueError("terms must not be empty")
        short_terms = {
            i: term
            for i, term in enumerate(terms)
            if len(term) <= MAX_FUZZY_TERM_LENGTH
        }
        self._long = [i for i in range(len(terms)) if i not in short_terms]
        self._long_terms = pa.array([terms[i] for i in self._long], pa.large_string())

        prefixes = {
            "",
            *(
                term[:end]
                for term in short_terms.values()
                for end in range(len(term) + 1)
            ),
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]], int)
        self._children = np.bincount(parents, minlength=len(node_ids))
        self._first_child = np.cumsum(self._children) - self._children + 1
        last_code_points = [0, *(ord(prefix[-1]) for prefix in prefixes[1:])]
        self._alphabet, self._letter = np.unique(last_code_points, return_inverse=True)

        # Each node stores the term ending there and its edit limit. For pruning, it also stores
        # its subtree's highest edit limit and a bitmask of the word lengths the subtree can match.
        self._term, self._own_edits = np.full((2, len(node_ids)), -1)
        self._most_edits = np.zeros(len(node_ids), int)
        self._word_lengths = np.zeros(len(node_ids), np.int64)
        for index, term in reversed(short_terms.items()):
            max_edits = allowed_edits(term)
            path = [node_ids[term[:end]] for end in range(len(term) + 1)]
            self._term[path[-1]], self._own_edits[path[-1]] = index, max_edits
            self._most_edits[path] = np.maximum(self._most_edits[path], max_edits)
            self._word_lengths[path] |= (2 << 2 * max_edits) - 1 << len(
                term
            ) - max_edits

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the closest term's index and edit distance for each word, or -1 if none matches.

        A term matches only within its own edit limit. An edit inserts, deletes or substitutes one
        code point. Ties are broken by the lowest term index.
        """
        lengths = np.minimum(pc.utf8_length(words).to_numpy(), 63)
        candidate_idx = np.flatnonzero(self._word_lengths[0] >> lengths & 1)
        exact_idx = (
            pc.index_in(words, self._long_terms.cast(words.type))
            .fill_null(-1)
            .to_numpy()
        )
        term_idx = np.array([*self._long, -1])[exact_idx]
        distances = np.where(exact_idx < 0, -1, 0)
        for start in range(0, len(candidate_idx), _WORDS_PER_BATCH):
            batch_idx = candidate_idx[start : start + _WORDS_PER_BATCH]
            matches = self._matches(words.take(batch_idx), lengths[batch_idx])
            matches = matches[:, np.lexsort(matches[::-1])]
            word_idx, best_idx = np.unique(matches[0], return_index=True)
            distances[batch_idx[word_idx]], term_idx[batch_idx[word_idx]] = matches[
                1:, best_idx
            ]
        return term_idx, distances

    def _matches(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return the word index, edit distance and term index of every match.

        All automata advance together, one trie level at a time. Bit i of ``states[e]`` is set if
        the word's first i characters are within e edits of the node's prefix.
        """
        char_masks = self._letter_places(words, lengths)
        accept_masks = np.int64(1) << lengths
        word_idx, node = np.arange(len(words)), np.zeros(len(words), int)
        states = [
            np.full(len(words), (2 << e) - 1) for e in range(self._most_edits[0] + 1)
        ]
        matches = []
        while len(word_idx):
            parent_idx = np.repeat(np.arange(len(word_idx)), self._children[node])
            word_idx, node = word_idx[parent_idx], concat_ranges(
                self._first_child[node], self._children[node]
            )
            eligible = np.flatnonzero(self._word_lengths[node] & accept_masks[word_idx])
            parent_idx, word_idx, node = (
                parent_idx[eligible],
                word_idx[eligible],
                node[eligible],
            )

            prev_states = [state[parent_idx] for state in states]
            match_mask = char_masks[word_idx, self._letter[node]]
            length_mask = accept_masks[word_idx] * 2 - 1
            states = [prev_states[0] << 1 & match_mask]
            for prev_lower, prev in zip(prev_states, prev_states[1:]):
                states.append(
                    (
                        prev << 1 & match_mask
                        | prev_lower
                        | (prev_lower | states[-1]) << 1
                    )
                    & length_mask
                )

            active = np.flatnonzero(np.choose(self._most_edits[node], states))
            word_idx, node, states = (
                word_idx[active],
                node[active],
                [state[active] for state in states],
            )
            distances = sum(state & accept_masks[word_idx] == 0 for state in states)
            is_match = distances <= self._own_edits[node]
            matches.append(
                [word_idx[is_match], distances[is_match], self._term[node[is_match]]]
            )
        return np.hstack(matches)

    def _letter_places(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build a bitmask per word and lexicon character, marking its 1-based positions."""
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        char_idx = np.searchsorted(self._alphabet, code_points, side="right") - 1
        bits = (self._alphabet[char_idx] == code_points) << concat_ranges(
            np.ones(len(words), np.int64), lengths
        )
        char_masks = np.zeros(len(words) * len(self._alphabet), np.int64)
        flat_idx = (
            np.repeat(np.arange(len(words)) * len(self._alphabet), lengths) + char_idx
        )
        np.add.at(char_masks, flat_idx, bits)
        return char_masks.reshape(len(words), -1)
