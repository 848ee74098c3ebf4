"""Prediction by partial matching (PPM): the probability of a byte given the preceding bytes.

An n-gram is a byte and its context, packed into one integer with the latest byte least significant.
The trie has one level per context length; dropping a context's oldest byte gives its parent. Escapes
follow method D (Howard, 1993), and a shorter context excludes the bytes seen in a longer one.
"""

import numpy as np

from tallyline.llm.texts import (
    NEWLINE,
    Words,
    lookup_indices,
    lengths_to_offsets,
    concat_ranges,
)

_GRAM_BYTES = 8


def gram_mask(order: int) -> int:
    """Return a bitmask selecting an n-gram's last byte and ``order`` bytes of context."""
    return (1 << 8 * (order + 1)) - 1


def extract_ngrams(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the texts, and the byte length of each text.

    Each text consists of its words joined by single spaces and terminated by a newline. The context
    before its first byte is also padded with newlines.
    """
    data, offsets = words.spaced()
    text_offsets = offsets[words.offsets]
    is_empty = words.counts == 0
    data[text_offsets[1:][~is_empty] - 1] = NEWLINE
    padded = np.insert(
        data, np.repeat(text_offsets[:-1], _GRAM_BYTES - 1 + is_empty), NEWLINE
    )
    sizes = np.diff(text_offsets) + is_empty
    windows = np.ndarray(len(padded) - _GRAM_BYTES + 1, ">i8", padded, strides=1)
    grams = windows[
        concat_ranges(lengths_to_offsets(sizes + _GRAM_BYTES - 1)[:-1], sizes)
    ]
    return grams.astype(np.int64) & gram_mask(order), sizes


def _sum_by_group(groups: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Return per-group totals, with a trailing 0 as the default for failed lookups (index -1)."""
    return np.append(np.bincount(groups, values), 0)


class Level:
    """The trie nodes for one context length, built from counts of n-grams of at least that order."""

    def __init__(
        self, order: int, grams: np.ndarray, counts: np.ndarray, parent: "Level | None"
    ):
        self.order, self.parent = order, parent
        self._grams, gram_indices = np.unique(
            grams & gram_mask(order), return_inverse=True
        )
        self._counts = _sum_by_group(gram_indices, counts)
        self._contexts, context_indices = np.unique(
            self._grams >> 8, return_inverse=True
        )
        self._totals = _sum_by_group(context_indices, self._counts[:-1])
        self._kinds = _sum_by_group(context_indices)
        self._hidden = (
            _sum_by_group(context_indices, parent.count(self._grams))
            if parent
            else self._totals
        )

    def count(self, grams: np.ndarray) -> np.ndarray:
        return self._counts[lookup_indices(self._grams, grams & gram_mask(self.order))]

    def node(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each context's total count, number of distinct next bytes, and their count in its parent."""
        context_indices = lookup_indices(
            self._contexts, (grams & gram_mask(self.order)) >> 8
        )
        return (
            self._totals[context_indices],
            self._kinds[context_indices],
            self._hidden[context_indices],
        )


def build_trie(
    grams: np.ndarray, counts: np.ndarray, order: int, root: Level | None = None
) -> Level:
    """Build a trie up to ``order``, extending ``root`` if given, and return its deepest level."""
    level = root
    for length in range(root.order + 1 if root else 0, order + 1):
        level = Level(length, grams, counts, level)
    return level


def log10_probabilities(trie: Level, grams: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte, backing off from the longest context.

    Any byte seen after a context is also seen after its parent. The excluded bytes are therefore
    exactly those of the previously visited context, which stores their count in the parent.
    """
    probability = np.ones(len(grams))
    pending_indices = np.arange(len(grams))
    excluded_count = excluded_distinct = np.zeros(len(grams))
    level = trie
    while level:
        count, (total, num_distinct, count_in_parent) = level.count(grams), level.node(
            grams
        )
        adjusted_total = np.maximum(total - excluded_count, 1)
        adjusted_distinct = num_distinct - excluded_distinct
        escape = np.where(
            adjusted_distinct > 0, adjusted_distinct / 2 / adjusted_total, 1
        )
        probability[pending_indices] *= np.where(
            count > 0, (count - 0.5) / adjusted_total, escape
        )
        unseen = count == 0
        grams = grams[unseen]
        pending_indices = pending_indices[unseen]
        excluded_count = count_in_parent[unseen]
        excluded_distinct = num_distinct[unseen]
        level = level.parent
    probability[pending_indices] /= 256 - excluded_distinct
    return np.log10(probability)
