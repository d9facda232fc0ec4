"""Fit a sparse factorization machine to a bounded sample of labelled texts, using all their terms as features.

Lasso regularization keeps nearly all coefficients at zero, so training optimizes a small active set and screens the
other terms for inclusion. A term is added if it predicts the label, or predicts the residuals either alone or jointly
with other terms. Pairs need a separate search because their interaction has no gradient while both factors are zero.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

from wakeline.llm.arrays import counts_to_run_ids, slices_by_cost, unique_counts

# Block sizes that limit how much of the sample is expanded to floating point at a time.
_BLOCK_EXAMPLES = 1024
_BLOCK_ENTRIES = 1 << 19
_BLOCK_TERMS = 1024


class FactorizationMachine(NamedTuple):
    """Fitted parameters. Row `i` of `weights` and `factors` corresponds to the sample's term index `used[i]`."""

    used: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


class TrainingSample:
    """Texts as lists of distinct hashed terms, with their `labels`. Terms are indexed by position in sorted `terms`."""

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray):
        self.labels = labels
        self._sizes = np.array([len(text) for text in texts])
        slices = list(slices_by_cost(self._sizes, _BLOCK_ENTRIES))
        self.terms = unique_counts(
            np.concatenate(
                [unique_counts(np.concatenate(texts[rows]))[0] for rows in slices]
            )
        )[0]
        term_indices = (
            np.searchsorted(self.terms, np.concatenate(texts[rows])).astype(np.int32)
            for rows in slices
        )
        self._blocks = list(zip(slices, term_indices, strict=True))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each term, sum `values` over the texts that contain it."""
        return sum(
            np.bincount(term_idx, values[text_idx], len(self.terms))
            for text_idx, term_idx in self._entries()
        )

    def occurrences(
        self, selected: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield occurrences of the `selected` terms per block, as text indices and positions within `selected`."""
        position_by_term = np.full(len(self.terms), -1)
        position_by_term[selected] = np.arange(len(selected))
        for text_idx, term_idx in self._entries():
            pos = position_by_term[term_idx]
            yield text_idx[pos >= 0], pos[pos >= 0]

    def presence(self, selected: np.ndarray) -> np.ndarray:
        """Return a packed indicator matrix with one row per text and one bit per `selected` term."""
        bits = np.zeros((len(self.labels), -(-len(selected) // 8)), np.uint8)
        for text_idx, pos in self.occurrences(selected):
            np.add.at(
                bits.ravel(),
                text_idx * bits.shape[1] + pos // 8,
                (128 >> pos % 8).astype(np.uint8),
            )
        return bits

    def _entries(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, term_idx in self._blocks:
            yield rows.start + counts_to_run_ids(self._sizes[rows]), term_idx


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_factorization_machine(
    sample: TrainingSample, rank: int, penalty: float, seed: int
) -> FactorizationMachine:
    """Grow the active set and refit until screening selects no untried terms. Both classes must be present."""
    doc_freq = sample.totals(np.ones(len(sample.labels)))
    positives = sample.totals(sample.labels.astype(float))
    evidence = _compute_prior_weights(sample, doc_freq, positives)
    # A term that is also common in negative texts may only co-occur with predictive terms, so it gets a zero prior.
    prior = np.maximum(evidence, 0) * (positives > 0.8 * doc_freq)
    # Spurious associations grow with the square root of document frequency, so scale the penalty to match.
    penalties = (penalty * np.sqrt(doc_freq + 1)).astype(np.float32)
    active = np.flatnonzero(evidence)
    is_tried = evidence != 0
    while True:
        model, errors = _minimise_loss(
            sample, active, prior[active], penalties[active], rank, seed
        )
        predicted = errors + sample.labels
        variances = (errors**2 + predicted * (1 - predicted)) / 2
        selectors = (
            _select_significant_pairs,
            _fall_back_to_all_pairs,
            _select_significant_terms,
        )
        candidates = (selector(sample, errors, variances) for selector in selectors)
        new_terms = next(
            (
                terms[~is_tried[terms]]
                for terms in candidates
                if not is_tried[terms].all()
            ),
            None,
        )
        if new_terms is None:
            return model
        active, is_tried[new_terms] = np.union1d(model.used, new_terms), True


def _compute_prior_weights(
    sample: TrainingSample, doc_freq: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    """Return each term's log odds ratio, weighted by the probability that the association is not due to chance.

    The probability is corrected for multiple comparisons across all terms that occur in more than one text.
    """
    repeated = np.flatnonzero(doc_freq > 1)
    with_term = np.stack([positives[repeated], (doc_freq - positives)[repeated]])
    observed = np.stack(
        [
            with_term,
            np.array([[sample.labels.sum()], [(~sample.labels).sum()]]) - with_term,
        ]
    )
    expected = (
        observed.sum(axis=0) * observed.sum(axis=1, keepdims=True) / len(sample.labels)
    )
    log_likelihood_ratio = (
        observed * np.log((observed + 1e-9) / (expected + 1e-9))
    ).sum(axis=(0, 1))
    log_odds = np.log((observed[:, 0] + 0.5) / (observed[:, 1] + 0.5))
    prob = sigmoid(log_likelihood_ratio - np.log(len(repeated) + 1))
    evidence = np.zeros(len(doc_freq), np.float32)
    evidence[repeated] = np.where(prob > 0.5, prob * (log_odds[0] - log_odds[1]), 0)
    return evidence


def _squared_z_score(sums: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Return the squared z-score of each residual sum, smoothed for small samples."""
    return sums**2 / (variances + 1)


def _select_significant_terms(
    sample: TrainingSample, errors: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Return terms whose residual sum is significant after correcting for multiple comparisons."""
    scores = _squared_z_score(sample.totals(errors), sample.totals(variances))
    return np.flatnonzero(scores > 2 * np.log(np.count_nonzero(scores > 1) + 5))


def _select_interaction_candidates(
    sample: TrainingSample, errors: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return terms that could form a significant pair, and the squared z-score threshold corrected for all pairs.

    A text's variance is half its absolute residual, so a significant pair must have same-sign residuals that sum to at
    least half the threshold.
    """
    error_mass = np.maximum(
        sample.totals(np.maximum(errors, 0)), sample.totals(np.maximum(-errors, 0))
    )
    threshold = 4 * np.log(np.count_nonzero(error_mass > 8) + 50)
    return np.flatnonzero(error_mass > threshold / 2), threshold


def _select_significant_pairs(
    sample: TrainingSample, errors: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Return the terms of every pair whose residual sum is significant and scores well above either term alone."""
    candidates, threshold = _select_interaction_candidates(sample, errors)
    term_scores = _squared_z_score(
        sample.totals(errors)[candidates], sample.totals(variances)[candidates]
    )
    bits = sample.presence(candidates)
    is_selected = np.zeros(len(candidates), dtype=bool)
    blocks = [
        slice(i, min(i + _BLOCK_TERMS, len(candidates)))
        for i in range(0, len(candidates), _BLOCK_TERMS)
    ]
    for block_a, block_b in combinations_with_replacement(blocks, 2):
        sums, var_sums = (
            np.zeros((len(candidates[block_a]), len(candidates[block_b])), np.float32)
            for _ in range(2)
        )
        for (rows, left), (_, right) in zip(
            _iter_unpacked_blocks(bits, block_a),
            _iter_unpacked_blocks(bits, block_b),
            strict=True,
        ):
            sums += (left.T * errors[rows]) @ right
            var_sums += (left.T * variances[rows]) @ right
        pair_scores = _squared_z_score(sums, var_sums)
        a, b = np.nonzero(pair_scores > threshold)
        is_joint = (
            pair_scores[a, b]
            > np.maximum(term_scores[block_a][a], term_scores[block_b][b])
            + threshold / 4
        )
        is_selected[block_a][a[is_joint]] = is_selected[block_b][b[is_joint]] = True
    return candidates[is_selected]


def _fall_back_to_all_pairs(
    sample: TrainingSample, errors: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Return all interaction candidates if most of the label variance is unexplained, and none otherwise.

    Groups of terms can be jointly predictive even when no single pair is frequent.
    """
    candidates, _ = _select_interaction_candidates(sample, errors)
    return (
        candidates if np.mean(errors**2) > sample.labels.var() / 2 else candidates[:0]
    )


def _iter_unpacked_blocks(
    bits: np.ndarray, columns: slice
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row blocks with the bits in `columns` unpacked to floats. `columns` must start on a byte boundary."""
    packed = bits[:, columns.start // 8 : -(-columns.stop // 8)]
    for start in range(0, len(bits), _BLOCK_EXAMPLES):
        rows = slice(start, start + _BLOCK_EXAMPLES)
        yield rows, np.unpackbits(
            packed[rows], axis=1, count=columns.stop - columns.start
        ).astype(np.float32)


def _minimise_loss(
    sample: TrainingSample,
    active: np.ndarray,
    prior: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    seed: int,
    steps: int = 400,
) -> tuple[FactorizationMachine, np.ndarray]:
    """Minimise the logistic loss with proximal Adam, using a lasso on weights and a group lasso on factors.

    Weights shrink towards `prior`, so a predictive term such as an insult keeps its weight even if it always co-occurs
    with another. Uninformative terms are pruned so that their noise does not accumulate in long texts. Returns the
    model and each text's residual.
    """
    params = (
        np.random.default_rng(seed)
        .normal(0, 0.02, (len(active), 1 + rank))
        .astype(np.float32)
    )
    params[:, 0] = 0
    bias = float(np.log(sample.labels.mean() / (1 - sample.labels.mean())))
    text_idx, term_idx = map(np.concatenate, zip(*sample.occurrences(active)))
    momentum = np.zeros_like(params)
    second_moment = np.zeros((len(active), 2), np.float32)
    penalties = penalties[:, None] * np.array([1, 2], np.float32)
    for step in range(1, steps + 1):
        errors, gradient = _compute_errors_and_gradient(
            text_idx, term_idx, sample.labels, bias, prior + params[:, 0], params[:, 1:]
        )
        bias -= 0.5 * float(errors.sum() / (1 + np.abs(errors).sum()))

        momentum += 0.2 * (gradient - momentum)
        second_moment += 0.1 * (_parameter_norms(gradient) ** 2 - second_moment)
        step_size = np.array([0.3, 0.1], np.float32) * min(
            1, 2 - 2 * step / (steps + 1)
        )
        step_size = step_size / (np.sqrt(second_moment / (1 - 0.9**step)) + penalties)
        params -= np.repeat(step_size, [1, rank], axis=1) * momentum
        # Factors start too small to produce useful interaction gradients, so delay their penalty to let them grow.
        warmup = np.clip([step / 50, (step - 50) / 100], 0, 1).astype(np.float32)
        shrinkage = step_size * penalties * warmup / (_parameter_norms(params) + 1e-12)
        params *= np.repeat(np.maximum(0, 1 - shrinkage), [1, rank], axis=1)
    keep_mask = (prior != 0) | params.any(axis=1)
    weights = (prior + params[:, 0])[keep_mask]
    factors = params[keep_mask, 1:]
    return (
        FactorizationMachine(
            active[keep_mask], bias, weights.astype(float), factors.astype(float)
        ),
        errors,
    )


def _compute_errors_and_gradient(
    text_idx: np.ndarray,
    term_idx: np.ndarray,
    labels: np.ndarray,
    bias: float,
    weights: np.ndarray,
    factors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's residual (prediction minus label) and the loss gradient for each term's weight and factors."""
    linear = weights - 0.5 * (factors**2).sum(axis=1)
    has_factors = factors.any(axis=1)[term_idx]
    factor_texts = text_idx[has_factors]
    factor_terms = term_idx[has_factors]
    sums = np.array(
        [
            np.bincount(factor_texts, axis[factor_terms], len(labels))
            for axis in factors.T.astype(float)
        ]
    )
    errors = (
        sigmoid(
            bias
            + np.bincount(text_idx, linear[term_idx], len(labels))
            + 0.5 * (sums**2).sum(axis=0)
        )
        - labels
    )
    has_grad = sums.any(axis=0)[text_idx]
    grad_texts = text_idx[has_grad]
    grad_terms = term_idx[has_grad]
    factor_grads = (
        np.bincount(grad_terms, (errors * axis)[grad_texts], len(weights))
        for axis in sums
    )
    gradient = np.column_stack(
        [np.bincount(term_idx, errors[text_idx], len(weights)), *factor_grads]
    ).astype(np.float32)
    gradient[:, 1:] -= gradient[:, :1] * factors
    return errors.astype(np.float32), gradient


def _parameter_norms(params: np.ndarray) -> np.ndarray:
    """Return each term's absolute weight and the L2 norm of its factor vector."""
    return np.column_stack(
        [np.abs(params[:, 0]), np.linalg.norm(params[:, 1:], axis=1)]
    )
