"""A hidden Markov model over integer symbols, trained with distributed Baum-Welch.

Each sequence is a non-empty binary value of unsigned 16-bit symbols. The forward-backward recursions are
scaled at every step (Rabiner, Proc. IEEE 1989), so sequences of any length avoid underflow.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    slice_by_weight,
)

MAX_SYMBOLS = 1 << 16

_SYMBOLS_PER_BATCH = 400_000
_INITIAL_SELF_TRANSITION_PROB = 0.98


@dataclass(frozen=True)
class _PackedSequences:
    """Sequences packed in time-major order, so one vectorised operation advances all active sequences by a step.

    The symbols at time step `t` are `symbols[steps[t] : steps[t + 1]]`, longest sequence first. `owners`
    holds the sequence index of each symbol.
    """

    symbols: np.ndarray
    owners: np.ndarray
    steps: np.ndarray

    @classmethod
    def parts_of(cls, sequences: pa.Array) -> Iterator[Self]:
        data, offsets = get_bytes_and_offsets(sequences)
        symbols = data.view("<u2")
        starts = offsets[:-1] // 2
        lengths = np.diff(offsets) // 2
        for chunk in slice_by_weight(lengths, _SYMBOLS_PER_BATCH):
            longest_first = chunk.start + np.argsort(-lengths[chunk], kind="stable")
            active_counts = np.cumsum(np.bincount(lengths[chunk])[:0:-1])[::-1]
            sequence_indices = longest_first[concat_ranges(0, active_counts)]
            time_steps = np.repeat(np.arange(len(active_counts)), active_counts)
            yield cls(
                symbols[starts[sequence_indices] + time_steps],
                sequence_indices,
                lengths_to_offsets(active_counts),
            )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Model probabilities: `initial[i]`, `transitions[i, j]` from state `i` to `j`, and `emissions[symbol, i]`."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def guess(cls, frequencies: np.ndarray, num_states: int, seed: int) -> Self:
        """Initialise a model with high self-transition probabilities and randomly perturbed `frequencies` as emissions."""
        emissions = frequencies[:, None] * np.random.default_rng(seed).lognormal(
            0, 0.7, (len(frequencies), num_states)
        )
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, frequencies: np.ndarray) -> Self:
        """Estimate the most probable model from `expected_counts` (M-step), smoothed to avoid zero probabilities."""
        num_states = counts.shape[1]
        state_probs = counts[: num_states + 1] + 1 / num_states
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        emissions = (
            counts[num_states + 1 :]
            + frequencies[:, None] * len(frequencies) / num_states
        )
        return cls(state_probs[0], state_probs[1:], emissions / emissions.sum(axis=0))

    def log10_likelihoods(self, sequences: pa.Array) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        totals = np.zeros(len(sequences))
        for packed in _PackedSequences.parts_of(sequences):
            scales = self._forward(
                self.emissions.take(packed.symbols, axis=0), packed.steps
            )
            totals += np.bincount(packed.owners, np.log10(scales[:, 0]), len(totals))
        return totals

    def expected_counts(self, sequences: pa.Array) -> np.ndarray:
        """Compute the expected counts (E-step), with one column per state.

        The rows hold the initial counts, then the transitions from each state, then the emissions of each symbol.
        """
        num_states = len(self.initial)
        counts = np.zeros((1 + num_states + len(self.emissions), num_states))
        transitions = self.transitions.astype(np.float32)
        emissions = self.emissions.astype(np.float32)
        transitions_t = np.ascontiguousarray(transitions.T)
        for packed in _PackedSequences.parts_of(sequences):
            # `backward` becomes the scaled probability of the current and all later symbols, given the current state.
            backward = emissions.take(packed.symbols, axis=0)
            forward = backward.copy()
            backward /= self._forward(forward, packed.steps)
            step_offsets = packed.steps.tolist()
            for prev_start, start, end in reversed(
                list(zip(step_offsets, step_offsets[1:], step_offsets[2:]))
            ):
                backward[prev_start : prev_start + end - start] *= backward[
                    start:end
                ].dot(transitions_t)

            num_sequences = step_offsets[1]
            active_counts = np.diff(packed.steps)
            prev_forward = forward.take(
                concat_ranges(packed.steps[:-2], active_counts[1:]), axis=0
            )
            counts[1 : num_states + 1] += (
                prev_forward.T @ backward[num_sequences:] * transitions
            )
            # Multiply by the state probability given the preceding symbols to get the state posterior.
            backward[:num_sequences] *= self.initial.astype(np.float32)
            backward[num_sequences:] *= prev_forward @ transitions
            counts[0] += backward[:num_sequences].sum(axis=0)
            symbols = packed.symbols.astype(np.intp)
            for state in range(num_states):
                counts[num_states + 1 :, state] += np.bincount(
                    symbols, backward[:, state], len(emissions)
                )
        return counts

    def _forward(self, probs: np.ndarray, step_offsets: np.ndarray) -> np.ndarray:
        """Run the forward pass in place, replacing the emission probabilities with filtered state distributions.

        Returns the scaling factor of each step: the probability of its symbol given the preceding symbols.
        """
        transitions = self.transitions.astype(probs.dtype)
        ones = np.ones((len(self.initial), 1), probs.dtype)
        scales = np.empty((len(probs), 1), probs.dtype)
        predicted = self.initial.astype(probs.dtype)[None]
        for start, end in pairwise(step_offsets.tolist()):
            current = probs[start:end]
            current *= predicted[: end - start]
            current /= current.dot(ones, scales[start:end])
            predicted = current.dot(transitions)
        return scales


def baum_welch(
    sequences: DataFrame,
    frequencies: np.ndarray,
    num_states: int,
    num_iterations: int,
    seed: int,
) -> HiddenMarkovModel:
    """Train a model on the `symbols` column. `frequencies` holds relative symbol frequencies, which must be positive.

    In each iteration, tasks sum the expected counts of their partitions and Spark aggregates them by symbol.
    Only the totals, one row per symbol, are collected to the driver.
    """
    model = HiddenMarkovModel.guess(frequencies, num_states, seed)
    columns = [f"state_{state}" for state in range(num_states)]
    schema = ", ".join(["place bigint", *(f"{column} double" for column in columns)])
    for _ in range(num_iterations):
        partial_counts_df = sequences.select("symbols").mapInArrow(
            partial(_compute_expected_counts, model, columns), schema
        )
        totals = (
            partial_counts_df.groupBy("place")
            .agg(*(F.sum(column).alias(column) for column in columns))
            .toArrow()
        )
        counts = np.zeros((1 + num_states + len(frequencies), num_states))
        counts[totals["place"].to_numpy()] = np.column_stack(
            [totals[column].to_numpy() for column in columns]
        )
        model = HiddenMarkovModel.from_counts(counts, frequencies)
    return model


def _compute_expected_counts(
    model: HiddenMarkovModel, columns: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = sum(
        (model.expected_counts(batch["symbols"]) for batch in batches),
        np.zeros((1, len(columns))),
    )
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch([nonzero_rows, *counts[nonzero_rows].T], ["place", *columns])
