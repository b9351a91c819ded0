"""Batched forward, backward and Viterbi algorithms for Markov chains."""

from itertools import pairwise

import numpy as np

from parcelcast.llm.arrays import sizes_to_offsets, sizes_to_segment_ids


class PackedSequences:
    """Variable-length sequences packed in time-major order, with the longest sequence first in each time step.

    Each recursion step is then one matrix product over a contiguous slice. `order` maps each packed position to its
    index in the concatenated sequences. Emission and state probability arrays have one row per state and one column
    per packed position.
    """

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = sizes_to_offsets(batch_sizes)
        time_steps = sizes_to_segment_ids(batch_sizes)
        self.sequence = longest_first[np.arange(len(time_steps)) - offsets[time_steps]]
        self.order = sizes_to_offsets(lengths)[self.sequence] + time_steps
        self.first = slice(0, np.count_nonzero(lengths))
        steps = pairwise(pairwise(offsets.tolist()))
        self._steps = [
            (slice(prev, prev + stop - start), slice(start, stop))
            for (prev, _), (start, stop) in steps
        ]

    def forward(
        self, initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised forward probabilities and the scaling factors, whose product is the likelihood."""
        alpha = emissions.copy()
        scale = np.empty(emissions.shape[1], emissions.dtype)
        transitions_t = transitions.T.copy()
        for prev, curr in [(None, self.first), *self._steps]:
            curr_alpha = alpha[:, curr]
            curr_alpha *= transitions_t @ alpha[:, prev] if prev else initial[:, None]
            curr_alpha /= np.add.reduce(curr_alpha, out=scale[curr])
        return alpha, scale

    def expectations(
        self, initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run forward-backward and return state posteriors, expected transition counts and forward scaling factors."""
        alpha, scale = self.forward(initial, transitions, emissions)
        weighted_beta = emissions / scale
        pairwise_sums = np.zeros(transitions.shape)
        for prev, curr in reversed(self._steps):
            pairwise_sums += alpha[:, prev] @ weighted_beta[:, curr].T
            beta = transitions @ weighted_beta[:, curr]
            weighted_beta[:, prev] *= beta
            alpha[:, prev] *= beta
        return alpha, pairwise_sums * transitions, scale

    def viterbi(
        self, initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
    ) -> np.ndarray:
        """Return the state at each packed position on the highest-scoring paths. Input scores are in log space."""
        best_scores = emissions.copy()
        best_scores[:, self.first] += initial[:, None]
        for prev, curr in self._steps:
            best_scores[:, curr] += (
                best_scores[:, None, prev] + transitions[:, :, None]
            ).max(axis=0)
        states = best_scores.argmax(axis=0)
        for prev, curr in reversed(self._steps):
            states[prev] = (best_scores[:, prev] + transitions[:, states[curr]]).argmax(
                axis=0
            )
        return states
