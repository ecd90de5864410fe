"""A generalised additive classifier with pairwise interactions.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). Features are binned, and shallow trees are boosted over the terms in round-robin order. Each
tree is added to its term's lookup table, so a prediction is a sum of one table cell per term.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

FEATURE_BINS = 64
PAIR_BINS = 16
LEARNING_RATE = 0.05
MIN_LEAF_ROWS = 2
# L2 regularisation added to a leaf's Hessian sum, which shrinks leaves with little data.
RIDGE = 0.3
# A new split must reduce the loss by more than label noise is likely to. Splits already in the
# table have a much lower gain threshold, so that both sides can be fitted to convergence.
MIN_GAIN = 7.0
MIN_REPEAT_GAIN = 0.5


@dataclass
class Term:
    """A lookup table of log-odds over the bins of a feature or feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.table = np.zeros([len(edges) + 1 for edges in self.edges])

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            edges.searchsorted(rows[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are the intercept plus one table cell per term."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        logits = np.full(len(rows), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(rows))
        return _logistic(logits)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, pairs: int = 6, max_rounds: int = 200
) -> AdditiveModel:
    """Fit the main effects, then the `pairs` interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept)
    logits = np.full(len(labels), intercept)
    main_effects = [
        Term((f,), (_compute_bin_edges(values, FEATURE_BINS),))
        for f, values in enumerate(rows.T)
    ]
    _boost(main_effects, rows, labels, logits, max_rounds)

    pair_edges = [_compute_bin_edges(values, PAIR_BINS) for values in rows.T]
    interactions = [
        Term((f, g), (pair_edges[f], pair_edges[g]))
        for f, g in combinations(range(len(pair_edges)), 2)
    ]
    interactions.sort(
        key=lambda term: -_fit_interaction_tree(
            _sums(term, term.cells(rows), labels, logits)
        )[0]
    )
    _boost(interactions[:pairs], rows, labels, logits, max_rounds)
    return AdditiveModel(intercept, (*main_effects, *interactions[:pairs]))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges midway between observed values, at the quantiles and in the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    widest_gap_idx = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 8]
    lower_idx = np.union1d(
        distinct.searchsorted(quantiles[quantiles < distinct[-1]]), widest_gap_idx
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _boost(
    terms: Sequence[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    max_rounds: int,
) -> None:
    """Run cyclic boosting, updating `terms` and `logits` in place.

    Stops early when no split exceeds its minimum gain.
    """
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(max_rounds):
        updated = False
        for term, cells in zip(terms, cells_by_term):
            stats = _sums(term, cells, labels, logits)
            if len(term.features) == 1:
                has_split = np.diff(term.table, append=term.table[-1]) != 0
                tree = _fit_feature_tree(
                    stats, np.where(has_split, MIN_REPEAT_GAIN, MIN_GAIN), depth=2
                )
            else:
                tree = _fit_interaction_tree(stats)[1]
            if np.ptp(tree) > 0:
                term.table += LEARNING_RATE * tree
                logits += LEARNING_RATE * tree.take(cells)
                updated = True
        if not updated:
            return


def _sums(
    term: Term, cells: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Compute the residual sum, Hessian sum and row count for each cell."""
    probs = _logistic(logits)
    weights = (labels - probs, probs * (1 - probs), None)
    stats = [np.bincount(cells, weight, term.table.size) for weight in weights]
    return np.reshape(stats, (3, *term.table.shape))


def _leaf_value(stats: np.ndarray) -> np.ndarray:
    return stats[0] / (stats[1] + RIDGE)


def _split_gain(leaves: Sequence[np.ndarray]) -> np.ndarray:
    """Return the gain from splitting a node into `leaves`, or 0 if any leaf has too few rows."""
    parent = sum(leaves)
    gain = sum(leaf[0] * _leaf_value(leaf) for leaf in leaves) - parent[
        0
    ] * _leaf_value(parent)
    return gain * np.all([leaf[2] >= MIN_LEAF_ROWS for leaf in leaves], axis=0)


def _fit_feature_tree(
    stats: np.ndarray, min_gains: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a tree on one feature and return its value for each bin.

    A split after bin `i` requires a gain greater than `min_gains[i]`.
    """
    left = stats.cumsum(axis=1)
    if depth:
        excess_gains = _split_gain([left, left[:, -1:] - left]) - min_gains
        if excess_gains.max() > 0:
            split_idx = excess_gains.argmax() + 1
            children = (slice(split_idx), slice(split_idx, None))
            return np.concatenate(
                [
                    _fit_feature_tree(stats[:, s], min_gains[s], depth - 1)
                    for s in children
                ]
            )
    return np.full(stats.shape[1], _leaf_value(left[:, -1]))


def _fit_interaction_tree(stats: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features; return its gain and cell values."""
    top_left = stats.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:]
    total = top_left[:, -1:, -1:]
    leaves = [top_left, top - top_left, left - top_left, total - top - left + top_left]
    gains = _split_gain(leaves)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    if gains.max() <= MIN_GAIN:
        return gains.max(), np.zeros(gains.shape)
    leaf_values = np.array(
        [_leaf_value(leaf[:, split_row, split_col]) for leaf in leaves]
    )
    rows, columns = np.indices(gains.shape)
    return gains.max(), leaf_values[2 * (rows > split_row) + (columns > split_col)]
