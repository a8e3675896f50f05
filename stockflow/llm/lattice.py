"""Subword segmentation lattices and the forward-backward algorithm over them."""

import base64
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from stockflow.llm.arrays import expand_runs, run_starts, to_byte_buffer


class Vocabulary:
    """A trie of subword pieces. Includes all single bytes, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        single_bytes = (bytes([value]) for value in range(256))
        self.pieces = list(dict.fromkeys(filter(None, [*pieces, *single_bytes])))
        nodes, transitions = {b"": 0}, []
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                if piece[:length] not in nodes:
                    transitions.append(
                        nodes[piece[: length - 1]] * 256 + piece[length - 1]
                    )
                    nodes[piece[:length]] = len(transitions)
        self._steps = pd.Index(transitions)
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        self.longest_piece = max(map(len, self.pieces))
        bigrams = [
            first << 8 | second
            for piece in self.pieces
            for first, second in pairwise(piece)
        ]
        self._is_seam = ~np.isin(np.arange(1 << 16), bigrams)

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a vocabulary from a ``.tiktoken`` rank file."""
        lines = Path(path).read_bytes().splitlines()
        return cls(
            [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte, returning 0 (the root) if there is no transition."""
        return self._steps.get_indexer(nodes * 256 + next_bytes) + 1

    def seams(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a new piece in every segmentation.

        A byte is marked if no piece contains the bigram it forms with the preceding byte.
        """
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._is_seam[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_boundary


def blockwise_log_likelihood(
    vocabulary: Vocabulary, word: bytes, log_probabilities: np.ndarray, block_bytes: int
) -> np.ndarray:
    """Compute :meth:`Lattice.log_likelihoods` in blocks for a word too long for one lattice."""
    prefix_scores = np.zeros((1, log_probabilities.shape[1]))
    for start in range(0, len(word), block_bytes):
        block = pa.array([word[start + 1 - len(prefix_scores) : start + block_bytes]])
        forward = Lattice(vocabulary, block).continued(prefix_scores, log_probabilities)
        prefix_scores = forward[-vocabulary.longest_piece :]
    return prefix_scores[-1]


class Lattice:
    """A lattice over a batch of words, with a node per byte boundary and an edge per piece match."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, offsets = to_byte_buffer(words)
        lengths = np.diff(offsets)
        self._word, self._depth = expand_runs(lengths + 1)
        self._last_points = offsets[1:] + np.arange(len(words))
        word_idx = np.repeat(np.arange(len(words)), lengths)
        position = np.arange(len(data))
        trie_node = np.zeros(len(data), np.int64)
        edges = [(position[:0],) * 3]
        while len(position):
            trie_node = vocabulary.step(trie_node, data[position])
            piece_id = vocabulary.piece_at[trie_node]
            matched = np.flatnonzero(piece_id >= 0)
            end = position[matched] + word_idx[matched] + 1
            edges.append((end - len(edges), end, piece_id[matched]))
            active = np.flatnonzero(
                (trie_node > 0) & (position + 1 < offsets[word_idx + 1])
            )
            position = position[active] + 1
            word_idx = word_idx[active]
            trie_node = trie_node[active]
        self._start, self._end, self._piece = map(np.concatenate, zip(*edges))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood under each model with the forward algorithm.

        The input has shape (pieces, models) and the result has shape (words, models).
        """
        forward = self._sweep(self._start, self._end, self._depth, log_probabilities)
        return forward[self._last_points]

    def continued(
        self, prefix_scores: np.ndarray, log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Return forward scores for all nodes of a single word, resuming from ``prefix_scores``."""
        return self._sweep(
            self._start, self._end, self._depth, log_probabilities, prefix_scores
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one model, weighting segmentations by posterior."""
        reverse_depth = self._last_points[self._word] - np.arange(len(self._word))
        forward = self._sweep(self._start, self._end, self._depth, log_probabilities)
        backward = self._sweep(self._end, self._start, reverse_depth, log_probabilities)
        word_idx = self._word[self._start]
        edge_scores = (
            forward[self._start] + log_probabilities[self._piece] + backward[self._end]
        )
        edge_counts = (
            np.exp(edge_scores - forward[self._last_points][word_idx])
            * word_counts[word_idx]
        )
        return np.bincount(self._piece, edge_counts, len(log_probabilities))

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
        weights: np.ndarray,
        prefix_scores: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the log-sum-exp of all path scores to each node, in order of depth."""
        scores = np.zeros((len(depth), *weights.shape[1:]))
        order = np.argsort(depth[target] * len(depth) + target, kind="stable")
        if prefix_scores is not None:
            scores[: len(prefix_scores)] = prefix_scores
            order = order[target[order] >= len(prefix_scores)]
        source = source[order]
        target = target[order]
        piece_id = self._piece[order]
        edge_offsets = run_starts(target)
        nodes = target[edge_offsets]
        edge_offsets = np.append(edge_offsets, len(target))
        for low, high in pairwise([*run_starts(depth[nodes]).tolist(), len(nodes)]):
            edges = slice(edge_offsets[low], edge_offsets[high])
            path_scores = scores.take(source[edges], axis=0) + weights.take(
                piece_id[edges], axis=0
            )
            local_offsets = edge_offsets[low:high] - edges.start
            scores[nodes[low:high]] = np.logaddexp.reduceat(path_scores, local_offsets)
        return scores
