"""Per-partition skip-gram training with negative sampling (Mikolov et al., 2013).

A word's state is its word vector concatenated with its context vector.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

WORDS_PER_STEP = 512
# Effective negative samples per pair. All pairs in a mini-batch share one larger sample of noise words.
NEGATIVE_SAMPLES = 5
NOISE_WORDS = 64
NOISE_EXPONENT = 0.75


class SkipGramTrainer:
    """Trains the states of the words in one partition. ``word_counts`` holds their frequencies in that partition."""

    def __init__(
        self,
        words: list[str],
        word_counts: np.ndarray,
        states: np.ndarray,
        window: int,
        seed: list[int],
    ):
        self.states = np.array(states, np.float32)
        self._centres, self._contexts = map(
            _AdaGradVectors, np.split(self.states, 2, axis=1)
        )
        self._index = pd.Index(words, dtype=object)
        self._noise = np.cumsum(word_counts**NOISE_EXPONENT)
        self._window = window
        self._random = np.random.default_rng([part % 2**64 for part in seed])

    def learn(self, texts: pa.ListArray, learning_rate: float) -> None:
        """Run one training pass over tokenized texts. Out-of-vocabulary words are dropped before windowing."""
        encoded = texts.flatten().dictionary_encode()
        word_ids = self._index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )[encoded.indices.to_numpy()]
        text_ids = np.repeat(
            np.arange(len(texts)), texts.value_lengths().fill_null(0).to_numpy()
        )[word_ids >= 0]
        word_ids = word_ids[word_ids >= 0]
        for start in range(0, len(word_ids), WORDS_PER_STEP):
            span = slice(start, start + WORDS_PER_STEP + self._window)
            self._step(word_ids[span], text_ids[span], learning_rate)

    def _step(
        self, word_ids: np.ndarray, text_ids: np.ndarray, learning_rate: float
    ) -> None:
        """Train in both directions on the pairs whose earlier word is among the first ``WORDS_PER_STEP``.

        Pair weights decrease with distance, matching the expected effect of a randomly sampled window size.
        """
        noise_ids = np.searchsorted(
            self._noise, self._random.random(NOISE_WORDS) * self._noise[-1]
        )
        centres = self._centres.vectors[word_ids]
        contexts = self._contexts.vectors[word_ids]
        noise_contexts = self._contexts.vectors[noise_ids]
        centre_grads = np.zeros_like(centres)
        context_grads = np.zeros_like(contexts)
        pair_weight_sums = np.zeros(len(word_ids), np.float32)
        for distance in range(1, min(self._window + 1, len(word_ids))):
            count = min(WORDS_PER_STEP, len(word_ids) - distance)
            earlier = slice(count)
            later = slice(distance, distance + count)
            weight = (text_ids[earlier] == text_ids[later]) * np.float32(
                1 - (distance - 1) / self._window
            )
            for centre, context in ((earlier, later), (later, earlier)):
                error = (
                    weight
                    * _logistic(
                        -np.einsum("ij,ij->i", centres[centre], contexts[context])
                    )
                )[:, None]
                centre_grads[centre] += error * contexts[context]
                context_grads[context] += error * centres[centre]
                pair_weight_sums[centre] += weight
        noise_error = (
            _logistic(centres @ noise_contexts.T)
            * (pair_weight_sums * (NEGATIVE_SAMPLES / NOISE_WORDS))[:, None]
        )
        self._centres.ascend(
            word_ids, centre_grads - noise_error @ noise_contexts, learning_rate
        )
        self._contexts.ascend(
            np.concatenate([word_ids, noise_ids]),
            np.concatenate([context_grads, -noise_error.T @ centres]),
            learning_rate,
        )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


class _AdaGradVectors:
    """Vectors updated with a per-vector AdaGrad learning rate, so that rare words get larger updates."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self._squares = np.full(len(vectors), 1e-12, np.float32)

    def ascend(
        self, word_ids: np.ndarray, gradients: np.ndarray, learning_rate: float
    ) -> None:
        """Sum the gradients for each distinct word and apply one gradient ascent step."""
        order = np.argsort(word_ids, kind="stable")
        group_starts = np.flatnonzero(np.diff(word_ids[order], prepend=-1))
        unique_ids = word_ids[order[group_starts]]
        summed_grads = np.add.reduceat(gradients[order], group_starts)
        self._squares[unique_ids] += (summed_grads**2).mean(axis=1)
        self.vectors[unique_ids] += (
            learning_rate * summed_grads / np.sqrt(self._squares[unique_ids, None])
        )
