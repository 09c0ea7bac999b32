"""Forward-backward algorithm over all subword segmentations of words (Kudo, 2018)."""

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from rotorlake.llm import arrays


class PieceTrie:
    """A trie of vocabulary pieces, identified by index. `pieces` must include every single byte."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        self._next = np.zeros(len(node_ids) * 256, np.min_scalar_type(len(node_ids)))
        self._next[[node_ids[p[:-1]] * 256 + p[-1] for p in prefixes[1:]]] = np.arange(
            1, len(node_ids)
        )
        self._piece = np.full(len(node_ids), -1, np.int32)
        self._piece[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def matches(
        self, text: np.ndarray, max_lengths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start offsets and ids of matching pieces for each length 1, 2, ...

        `max_lengths` limits the length of a match at each offset.
        """
        start = np.arange(len(text))
        node = np.zeros(len(text), np.int64)
        results = []
        for length in count(1):
            node = self._next[node * 256 + text[start + length - 1]].astype(np.int64)
            piece = self._piece[node]
            matched = np.flatnonzero(piece >= 0)
            results.append((start[matched], piece[matched]))
            active = np.flatnonzero((node > 0) & (max_lengths[start] > length))
            if not len(active):
                return results
            start, node = start[active], node[active]


class Lattice:
    """A segmentation lattice for a batch of words. Nodes are byte offsets and edges are pieces.

    Words are split into independent segments at offsets that no piece spans. Each pass is
    vectorised across all segments, so the longest segment determines the number of steps.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        text, offsets = arrays.flatten_bytes(words)
        word_idx = arrays.expand_counts(np.diff(offsets))[0]
        position = np.arange(len(text))
        matches = trie.matches(text, offsets[word_idx + 1] - position)
        max_end = np.zeros(len(text) + 1, np.int64)
        for length, (start, _) in enumerate(matches, start=1):
            max_end[start + 1] = start + length
        is_segment_start = np.maximum.accumulate(max_end)[:-1] == position
        segment_idx = is_segment_start.cumsum() - 1
        segment_starts = np.flatnonzero(is_segment_start)

        start, piece = map(np.concatenate, zip(*matches, strict=True))
        length = np.repeat(
            np.arange(1, len(matches) + 1), [len(starts) for starts, _ in matches]
        )
        step = ((position - segment_starts[segment_idx])[start] + length) * len(
            matches
        ) + length
        order = np.argsort(
            step.astype(np.min_scalar_type(step.max(initial=0))), kind="stable"
        )
        start = start[order]
        # Steps are in topological order, and no two edges in the same step share a node.
        self._steps = [
            slice(*s) for s in pairwise([*arrays.run_starts(step[order]), len(order)])
        ]
        self._piece = piece[order]
        self._stretch = segment_idx[start]
        self._source = start + self._stretch
        self._target = self._source + length[order]
        self._entry = segment_starts + np.arange(len(segment_starts))
        self._exit = np.append(segment_starts, len(text))[1:] + np.arange(
            len(segment_starts)
        )
        self._word = word_idx[segment_starts]
        self._n_words = len(words)
        self._n_nodes = len(text) + len(segment_starts)

    def _sweep(self, log_p: np.ndarray, backward: bool = False) -> np.ndarray:
        """Return the log total probability of all paths to each node, or from it if `backward`."""
        log_sums = np.full((self._n_nodes, *log_p.shape[1:]), -np.inf)
        log_sums[self._exit if backward else self._entry] = 0
        src, dst = (
            (self._target, self._source) if backward else (self._source, self._target)
        )
        for step in reversed(self._steps) if backward else self._steps:
            path_log_p = log_sums.take(src[step], axis=0) + log_p.take(
                self._piece[step], axis=0
            )
            log_sums[dst[step]] = np.logaddexp(
                log_sums.take(dst[step], axis=0), path_log_p
            )
        return log_sums

    def log_likelihoods(self, log_p: np.ndarray) -> np.ndarray:
        """Return word log likelihoods, shape (models, words), given `log_p` as (pieces, models)."""
        segment_log_p = self._sweep(log_p)[self._exit]
        return np.array(
            [
                np.bincount(self._word, column, self._n_words)
                for column in segment_log_p.T
            ]
        )

    def expected_counts(self, log_p: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each piece's expected count under one model, given word counts in `weights`."""
        log_alpha = self._sweep(log_p)
        log_beta = self._sweep(log_p, backward=True)
        edge_log_p = (
            log_alpha[self._source] + log_p[self._piece] + log_beta[self._target]
        )
        posterior = np.exp(edge_log_p - log_alpha[self._exit][self._stretch])
        return np.bincount(
            self._piece, posterior * weights[self._word][self._stretch], len(log_p)
        )
