"""Minimal finite-state acceptor for a word list and its composition with a one-edit transducer, for use in tasks."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tallyline.llm.texts import (
    to_binary_array,
    lookup_indices,
    lengths_to_offsets,
    concat_ranges,
)

# Symbols are code points plus one, which reserves 0 for the end-of-word marker. The marker is never edited.
END_SYMBOL = 0
_FINAL_STATE = 0
_NOTHING = -1


def encode_symbols(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat symbol array, with :data:`END_SYMBOL` after each word, and the encoded length of each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    return np.insert(code_points + 1, np.cumsum(lengths), END_SYMBOL), lengths + 1


def _group_indices_by_value(values: np.ndarray) -> list[np.ndarray]:
    """Return a list whose element ``i`` holds the indices where ``values == i``."""
    return np.split(
        np.argsort(values, kind="stable"), np.cumsum(np.bincount(values))[:-1]
    )


class _Trie:
    """Trie of sorted, distinct words, stored in level order. Node 0 is the root; arc ``i`` leads to node ``i + 1``."""

    def __init__(self, words: Sequence[str]):
        symbols, lengths = encode_symbols(words)
        word_ids = np.repeat(np.arange(len(words)), lengths)
        depths = concat_ranges(np.zeros_like(lengths), lengths)
        prev_word_symbols = symbols[np.arange(len(symbols)) - lengths[word_ids - 1]]
        is_mismatch = (symbols != prev_word_symbols) | (word_ids == 0)
        lcp_lengths = np.minimum.reduceat(
            np.where(is_mismatch, depths, len(symbols)),
            lengths_to_offsets(lengths)[:-1],
        )
        arcs = np.flatnonzero(depths >= lcp_lengths[word_ids])
        arcs = arcs[np.argsort(depths[arcs], kind="stable")]
        sort_keys = depths[arcs] * len(words) + word_ids[arcs]
        sources = np.searchsorted(sort_keys, sort_keys - len(words), side="right")

        self.labels = symbols[arcs]
        self.skipped = word_ids[arcs] - np.append(0, word_ids[arcs])[sources]
        self.degrees = np.bincount(sources, minlength=len(arcs) + 1)
        self._first_arcs = lengths_to_offsets(self.degrees)
        self.heights = np.zeros(len(arcs) + 1, np.int64)
        for level_arcs in reversed(_group_indices_by_value(depths[arcs])):
            np.maximum.at(
                self.heights, sources[level_arcs], self.heights[level_arcs + 1] + 1
            )

    def arcs_of(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self._first_arcs[nodes], self.degrees[nodes])

    def equivalence_classes(self) -> np.ndarray:
        """Return a class id per node. Nodes that accept the same suffixes share an id (Revuz, 1992)."""
        classes = np.full(len(self.heights), _FINAL_STATE)
        num_classes = 1
        for nodes in _group_indices_by_value(self.heights)[1:]:
            arcs = self.arcs_of(nodes)
            arc_keys = self.labels[arcs] << 32 | classes[arcs + 1]
            signatures = to_binary_array(
                arc_keys.view(np.uint8),
                lengths_to_offsets(self.degrees[nodes]) * arc_keys.itemsize,
            )
            encoded = pc.dictionary_encode(signatures)
            classes[nodes] = num_classes + encoded.indices.to_numpy()
            num_classes += len(encoded.dictionary)
        return classes


class Acceptor:
    """Minimal deterministic finite automaton for a non-empty list of sorted, distinct words.

    ``skipped`` holds the number of words each arc skips, so its sum along a path is the word's index.
    """

    def __init__(self, words: Sequence[str]):
        trie = _Trie(words)
        classes = trie.equivalence_classes()
        states, nodes = np.unique(classes, return_index=True)
        arcs = trie.arcs_of(nodes)
        self.start, self.size = classes[0], len(states)
        self.labels = trie.labels[arcs]
        self.targets = classes[arcs + 1]
        self.skipped = trie.skipped[arcs]
        self._degrees = trie.degrees[nodes]
        self._first_arcs = lengths_to_offsets(self._degrees)
        self._keys = np.repeat(states, self._degrees) << 32 | self.labels

    def leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs as parallel arrays of (index into ``states``, arc index)."""
        degrees = self._degrees[states]
        return np.repeat(np.arange(len(states)), degrees), concat_ranges(
            self._first_arcs[states], degrees
        )

    def following(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each state's outgoing arc with the given label, or -1 if there is none."""
        return lookup_indices(self._keys, states << 32 | labels)


class _Transitions(NamedTuple):
    """Arcs of the composed automaton. Each target state is a (``left``, ``edited``, ``right``) triple."""

    source: np.ndarray
    left: np.ndarray
    edited: np.ndarray
    right: np.ndarray
    left_skipped: np.ndarray
    right_skipped: np.ndarray
    deleted: np.ndarray


def _edit_transitions(
    words: Acceptor, left: np.ndarray, edited: np.ndarray, right: np.ndarray
) -> _Transitions:
    """Return the transitions allowed before copying a symbol: a no-op, or the single deletion or substitution.

    Before the edit, both acceptors are in the same state. Insertions and substitutions with a lower
    symbol are omitted because they would only produce the same pairs in reverse order.
    """
    unedited = np.flatnonzero(edited == 0)
    indices, arcs = words.leaving(left[unedited])
    is_editable = words.labels[arcs] != END_SYMBOL
    sources = unedited[indices[is_editable]]
    arcs = arcs[is_editable]
    indices, right_arcs = words.leaving(right[sources])
    is_higher = right_arcs > arcs[indices]
    indices = indices[is_higher]
    right_arcs = right_arcs[is_higher]
    targets, skipped = words.targets, words.skipped
    transition_groups = (
        _Transitions(np.arange(len(left)), left, edited, right, 0, 0, _NOTHING),
        _Transitions(
            sources,
            targets[arcs],
            1,
            right[sources],
            skipped[arcs],
            0,
            words.labels[arcs],
        ),
        _Transitions(
            sources[indices],
            targets[arcs[indices]],
            1,
            targets[right_arcs],
            skipped[arcs[indices]],
            skipped[right_arcs],
            _NOTHING,
        ),
    )
    return _Transitions(
        *np.hstack([np.broadcast_arrays(*group) for group in transition_groups])
    )


def _copy_transitions(
    words: Acceptor, edits: _Transitions, symbol: int | None
) -> _Transitions:
    """Extend each edit transition with a symbol both acceptors consume: ``symbol``, or any symbol if None.

    Only the last character in a run of identical characters can be deleted, so each pair has a unique path.
    """
    if symbol is None:
        edit_indices, left_arcs = words.leaving(edits.left)
    else:
        left_arcs = words.following(edits.left, symbol)
        edit_indices, left_arcs = (
            np.flatnonzero(left_arcs >= 0),
            left_arcs[left_arcs >= 0],
        )
    right_arcs = words.following(edits.right[edit_indices], words.labels[left_arcs])
    is_valid = (right_arcs >= 0) & (
        words.labels[left_arcs] != edits.deleted[edit_indices]
    )
    transitions = _Transitions(*(values[edit_indices[is_valid]] for values in edits))
    left_arcs = left_arcs[is_valid]
    right_arcs = right_arcs[is_valid]
    return transitions._replace(
        left=words.targets[left_arcs],
        right=words.targets[right_arcs],
        left_skipped=transitions.left_skipped + words.skipped[left_arcs],
        right_skipped=transitions.right_skipped + words.skipped[right_arcs],
    )


class _Layer(NamedTuple):
    """Arcs that copy a pair's n-th common symbol, with a mask of the accepting target states."""

    sources: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray
    accepting: np.ndarray


def _compose(words: Acceptor, prefix: Sequence[int]) -> list[_Layer]:
    """Build the acceptor-transducer-acceptor composition for paths whose copied symbols start with ``prefix``."""
    shape = (words.size, 2, words.size)
    prefix_symbols = iter(prefix)
    states = np.array([[words.start], [0], [words.start]])
    layers = []
    while len(states[0]):
        transitions = _copy_transitions(
            words, _edit_transitions(words, *states), next(prefix_symbols, None)
        )
        state_ids = np.ravel_multi_index(
            (transitions.left, transitions.edited, transitions.right), shape
        )
        state_ids, targets = np.unique(state_ids, return_inverse=True)
        left, edited, _ = states = np.unravel_index(state_ids, shape)
        skipped = np.stack(
            [transitions.left_skipped, transitions.right_skipped], axis=1
        )
        layers.append(
            _Layer(
                transitions.source,
                targets,
                skipped,
                (left == _FINAL_STATE) & (edited == 1),
            )
        )
    return layers


def _prune_layers(layers: list[_Layer]) -> list[_Layer]:
    """Keep only the arcs that can reach an accepting state, sorted by source state."""
    pruned_layers = []
    live_sources = np.empty(0, np.int64)
    for layer in reversed(layers):
        is_live = layer.accepting.copy()
        is_live[live_sources] = True
        arcs = np.flatnonzero(is_live[layer.targets])
        arcs = arcs[np.argsort(layer.sources[arcs])]
        live_sources = layer.sources[arcs]
        pruned_layers.append(
            _Layer(
                live_sources, layer.targets[arcs], layer.skipped[arcs], layer.accepting
            )
        )
    return pruned_layers[::-1]


def find_one_edit_pairs(words: Acceptor, prefix: Sequence[int] = ()) -> np.ndarray:
    """Return the unique index pairs of words at edit distance 1 whose common symbols start with ``prefix``."""
    states = np.zeros(1, np.int64)
    index_pairs = np.zeros((1, 2), np.int64)
    accepted_pairs = []
    for layer in _prune_layers(_compose(words, prefix)):
        first_arcs = np.searchsorted(layer.sources, states)
        degrees = np.searchsorted(layer.sources, states, side="right") - first_arcs
        arcs = concat_ranges(first_arcs, degrees)
        states = layer.targets[arcs]
        index_pairs = np.repeat(index_pairs, degrees, axis=0) + layer.skipped[arcs]
        accepted_pairs.append(index_pairs[layer.accepting[states]])
    return np.concatenate(accepted_pairs)
