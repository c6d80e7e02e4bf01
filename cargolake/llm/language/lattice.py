"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from cargolake.llm.support import ragged

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


def read_pieces(path: str) -> list[bytes]:
    """Read a SentencePiece model's pieces, adding all single bytes so any word can be segmented.

    Word-initial pieces start with a space.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = {
        model.id_to_piece(piece_id).replace(_WORD_START, " ").encode()
        for piece_id in range(model.vocab_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    return sorted(pieces | {bytes([byte]) for byte in range(256)})


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice for a batch of words: nodes are byte boundaries, edges are pieces."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    word: np.ndarray
    first_node: np.ndarray
    last_node: np.ndarray

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood under each model, marginalized over segmentations.

        The input has shape (pieces, models) and the result has shape (words, models).
        """
        return self._forward(log_probabilities[self.piece])[self.last_node]

    def posteriors(self, edge_weights: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability given its word, from per-edge log weights."""
        weights = edge_weights[:, None]
        depth_from_end = self.last_node[self.word] - self.source
        log_alpha = self._forward(weights)
        log_beta = self._sweep(self.target, self.source, depth_from_end, weights)
        log_likelihood = log_alpha[self.last_node[self.word]]
        return np.exp(
            log_alpha[self.source] + weights + log_beta[self.target] - log_likelihood
        ).ravel()

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        depth = self.target - self.first_node[self.word]
        return self._sweep(self.source, self.target, depth, weights)

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depth: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths into each node, one depth level at a time."""
        log_sums = np.zeros((self.last_node[-1] + 1, weights.shape[1]))
        order = np.argsort(depth * len(log_sums) + targets)
        for edges in np.split(order, ragged.run_starts(depth[order])[1:]):
            incoming = log_sums[sources[edges]] + weights[edges]
            nodes = targets[edges]
            starts = ragged.run_starts(nodes)
            log_sums[nodes[starts]] = np.maximum.reduceat(incoming, starts)
            log_sums[nodes[starts]] += np.log(
                np.add.reduceat(np.exp(incoming - log_sums[nodes]), starts)
            )
        return log_sums


class PieceTrie:
    """A trie that finds all piece matches in words. Every possible input byte must be a piece."""

    def __init__(self, pieces: Sequence[bytes]):
        arcs: dict[int, int] = {}
        final_states = []
        for piece in pieces:
            state = 0
            for byte in piece:
                state = arcs.setdefault(state << 9 | byte, len(arcs) + 1)
            final_states.append(state)
        self._arcs = pd.Index(list(arcs), np.int64)
        self._piece_at = np.full(len(arcs) + 1, -1)
        self._piece_at[final_states] = np.arange(len(pieces))

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice for one or more words, prefixing each with a space."""
        data, offsets = ragged.to_bytes(words)
        # Each word ends with the sentinel 256, which matches no piece and marks its last node.
        delimiters = np.tile([ord(" "), 256], len(words))
        labels = np.insert(
            data.astype(np.int16), np.repeat(offsets, 2)[1:-1], delimiters
        )
        node_counts = np.diff(offsets) + 2

        edges = []
        start = np.arange(len(labels))
        state = np.zeros(len(labels), np.int64)
        while len(start):
            state = self._arcs.get_indexer(state << 9 | labels[start + len(edges)]) + 1
            start, state = start[state > 0], state[state > 0]
            piece = self._piece_at[state]
            source = start[piece >= 0]
            edges.append((source, source + len(edges) + 1, piece[piece >= 0]))
        source, target, piece = map(np.concatenate, zip(*edges))
        node_offsets = ragged.lengths_to_offsets(node_counts)
        word_idx = ragged.parent_indices(node_counts)[source]
        return Lattice(
            source, target, piece, word_idx, node_offsets[:-1], node_offsets[1:] - 1
        )
