"""NumPy routines for a hashed maximum-entropy language model with a class-factored softmax (Mikolov et al., 2011).

    P(token | history) = P(class | history) * P(subclass | class, history) * ... * P(token | leaf)

The classes form a tree with branching factor ``WIDTH``, whose leaves ``Lexicon`` calls *members*. Frequent
tokens are grouped by rank and have short paths. All others are hashed across the remaining classes; tokens that
collide on a leaf split its probability by their smoothed counts. Every softmax starts from the unigram
distribution and adds one weight row per history feature, indexed by hashing the feature's words and the softmax id.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from tillsight.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets
from tillsight.llm.words import tokenize_whitespace

# The number of outcomes of each softmax.
WIDTH = 16
# Out-of-vocabulary token, used for anything not seen in training. The last class is reserved for it.
UNKNOWN = -1

_EMPTY_MASS = 1e-12
_MINIBATCH_SIZE = 4096
_INITIAL_ACCUMULATOR = 4.0


def tokenise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes followed by the end token (0), and their offsets."""
    tokens, offsets = tokenize_whitespace(texts).spaced(1)
    return tokens.view(np.int64), offsets


def required_levels(vocab_size: int) -> int:
    """Return the minimum tree depth, at least three, that gives more than two leaves per vocabulary token."""
    return max(3, math.ceil(math.log(2 * vocab_size + 1, WIDTH)))


@dataclass(frozen=True, eq=False)
class Lexicon:
    """The most frequent ``tokens`` in descending order of their ``counts``, and totals over all training tokens.

    The path to each of the ``WIDTH ** levels`` leaves has up to ``levels`` softmaxes. For each leaf in
    ``hashed_members``, ``unlisted`` holds the total smoothed count of its training tokens that are not in ``tokens``.
    """

    tokens: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    levels: int
    unlisted: np.ndarray | int = 0

    @property
    def smoothed_total(self) -> int:
        """The total token count after add-one smoothing over all known tokens and ``UNKNOWN``."""
        return self.total + self.distinct + 1

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's frequency rank, or -1 if it is not in the lexicon."""
        return self._index.get_indexer(tokens)

    @cached_property
    def _own_members(self) -> np.ndarray:
        """Dedicated leaves for the top-ranked tokens. The n-th class is split evenly among ``WIDTH ** n`` tokens."""
        class_size = WIDTH ** (self.levels - 1)
        class_leaves = (
            np.arange((n - 1) * class_size, n * class_size, class_size // WIDTH**n)
            for n in range(1, self.levels)
        )
        return np.concatenate([np.zeros(0, np.int64), *class_leaves])[
            : len(self.tokens)
        ]

    @property
    def hashed_members(self) -> range:
        """The leaves assigned by hash, between the classes of the top-ranked tokens and the ``UNKNOWN`` class."""
        class_size = WIDTH ** (self.levels - 1)
        return range((self.levels - 1) * class_size, (WIDTH - 1) * class_size)

    def members(self, tokens: np.ndarray) -> np.ndarray:
        ranks = self.ranks(tokens)
        hashed_leaves = self.hashed_members
        leaves = np.where(
            tokens == UNKNOWN,
            hashed_leaves.stop,
            hashed_leaves.start + tokens % len(hashed_leaves),
        )
        frequent_indices = np.flatnonzero(
            (ranks >= 0) & (ranks < len(self._own_members))
        )
        leaves[frequent_indices] = self._own_members[ranks[frequent_indices]]
        return leaves

    @cached_property
    def log_priors(self) -> np.ndarray:
        """Unigram log-probabilities with one row per softmax, in level order."""
        mass = (
            np.bincount(self.members(self.tokens), self.counts + 1, WIDTH**self.levels)
            + _EMPTY_MASS
        )
        mass[self.hashed_members.start : self.hashed_members.stop] += self.unlisted
        mass[self.hashed_members.stop] += 1
        branch_mass = np.vstack(
            [
                mass.reshape(WIDTH**level, WIDTH, -1).sum(axis=2)
                for level in range(self.levels)
            ]
        )
        return np.log(branch_mass / branch_mass.sum(axis=1, keepdims=True)).astype(
            np.float32
        )

    @cached_property
    def is_open(self) -> np.ndarray:
        """A mask of the softmaxes with more than one possible outcome. The others can be skipped."""
        return self.log_priors.max(axis=1) < -1e-7


@dataclass(frozen=True)
class Choices:
    """A sparse batch with one example per non-trivial softmax on each token's path.

    Each example holds the softmax id, a weight row index per feature and the target outcome. Every token's path
    starts at the root, softmax 0.
    """

    softmax: np.ndarray
    rows: np.ndarray
    outcome: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, offsets: np.ndarray, lexicon: Lexicon, row_bits: int
    ) -> "Choices":
        return cls.after(history_features(tokens, offsets), tokens, lexicon, row_bits)

    @classmethod
    def after(
        cls, features: np.ndarray, tokens: np.ndarray, lexicon: Lexicon, row_bits: int
    ) -> "Choices":
        level_sizes = WIDTH ** np.arange(lexicon.levels)
        leaves = lexicon.members(tokens)
        level_offsets = lengths_to_offsets(level_sizes) * WIDTH
        paths = np.column_stack(
            [
                offset + leaves // subtree_size
                for offset, subtree_size in zip(level_offsets, level_sizes[::-1])
            ]
        )
        is_active = lexicon.is_open.take(paths // WIDTH)
        is_active[:, 0] = True
        active_steps = np.flatnonzero(is_active)
        softmax, outcome = np.divmod(paths.take(active_steps), WIDTH)
        # Reserve half of the rows for the previous-word feature to avoid collisions with the far more numerous word pairs.
        quarter_rows = 1 << (row_bits - 2)
        rows = features.take(active_steps // lexicon.levels, axis=1) + softmax
        rows &= np.array([[2], [1], [1]]) * quarter_rows - 1
        rows += np.array([[0], [2], [3]]) * quarter_rows
        return cls(softmax, rows, outcome)

    def minibatches(self) -> list["Choices"]:
        slices = (
            slice(start, start + _MINIBATCH_SIZE)
            for start in range(0, len(self.softmax), _MINIBATCH_SIZE)
        )
        return [
            Choices(self.softmax[span], self.rows[:, span], self.outcome[span])
            for span in slices
        ]

    def probabilities(self, weights: np.ndarray, log_priors: np.ndarray) -> np.ndarray:
        logits = weights.take(self.rows[0], axis=0)
        for rows in self.rows[1:]:
            logits += weights.take(rows, axis=0)
        np.clip(logits, -12, 12, out=logits)
        logits += log_priors.take(self.softmax, axis=0)
        np.exp(logits, out=logits)
        logits /= np.einsum("ij->i", logits)[:, None]
        return logits

    @property
    def taken(self) -> np.ndarray:
        """Indices of the target outcomes in the flattened probability matrix."""
        return np.arange(len(self.outcome)) * WIDTH + self.outcome


def history_features(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute three feature hashes per token: the previous word, the word before that (a skip-gram), and the pair."""
    lag1 = _lag_values(mix64(tokens.view(np.uint64) + GOLDEN_RATIO_64), offsets)
    lag2 = _lag_values(lag1, offsets)
    return np.stack([lag1, lag2, mix64(lag2 * GOLDEN_RATIO_64 + lag1)]).view(np.int64)


def _lag_values(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag values by one token within each text, filling the first position with 0."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = 0
    return shifted


def log10_gains(choices: Choices, weights: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """Return each token's log10 likelihood ratio between the model and the unigram baseline."""
    target_probs = [
        batch.probabilities(weights, lexicon.log_priors).take(batch.taken)
        for batch in choices.minibatches()
    ]
    if not target_probs:
        return np.zeros(0)
    gains = np.log(np.concatenate(target_probs)) - lexicon.log_priors.take(
        choices.softmax * WIDTH + choices.outcome
    )
    return np.add.reduceat(
        gains, np.flatnonzero(choices.softmax == 0), dtype=np.float64
    ) / np.log(10)


def adagrad_update(
    choices: Choices,
    weights: np.ndarray,
    grad_sq_sum: np.ndarray,
    log_priors: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply AdaGrad steps on the log-loss in place. ``grad_sq_sum`` accumulates each row's squared gradients."""
    # Viewing adjacent weights as one complex number halves the number of scatter-add writes.
    weight_pairs = weights.view(np.complex64).ravel()
    columns = np.arange(WIDTH // 2)[:, None]
    for batch in choices.minibatches():
        gradient = batch.probabilities(weights, log_priors)
        gradient.ravel()[batch.taken] -= 1
        grad_sq = np.einsum("ij,ij->i", gradient, gradient)
        grad_by_column = np.ascontiguousarray(gradient.view(np.complex64).T)
        for rows in batch.rows:
            np.add.at(grad_sq_sum, rows, grad_sq)
            step = grad_by_column * (
                np.float32(-learning_rate)
                / np.sqrt(grad_sq_sum.take(rows) + np.float32(_INITIAL_ACCUMULATOR))
            )
            np.add.at(
                weight_pairs, (rows * (WIDTH // 2) + columns).ravel(), step.ravel()
            )
