"""Calibration of the toxicity curve and the grammar's pattern weights on labelled examples.

An example's evidence is the sum, over its matches, of the match strength times the weights of the
patterns used by that match. Its log-odds of being toxic are

    bias + slope * ln(1 + evidence) + length_slope * length

The model is fitted by Fisher scoring with a Gaussian prior centred on the input curve and log
weights. A pattern absent from the examples therefore keeps its weight, and a rare one changes little.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.transducers import PATTERNS, Grammar

# Precisions (inverse variances) of the Gaussian prior.
_CURVE_PULL, _WEIGHT_PULL = 0.1, 4.0
_MOST_STEPS, _TOLERANCE = 100, 1e-7


def calibrate(
    examples: pa.Table,
    curve: Sequence[float],
    grammar: Grammar,
    free: Sequence[str] = PATTERNS,
) -> tuple[list[float], Grammar]:
    """Return the MAP estimate of the curve, and `grammar` with its `free` pattern weights fitted.

    Each example has a `toxic` label, a `length`, and `matches`, each with a `patterns` bitmask and
    a `strength`.
    """
    matches = examples["matches"].combine_chunks()
    n = len(examples)
    toxic = examples["toxic"].to_numpy()
    length = examples["length"].to_numpy()
    example_idx = pc.list_parent_indices(matches).to_numpy()
    bits, strength = (
        matches.flatten().field(name).to_numpy() for name in ("patterns", "strength")
    )
    pattern_mask = bits[:, None] >> np.arange(len(PATTERNS)) & 1
    base_scores = strength * np.where(
        pattern_mask, [getattr(grammar, name) for name in PATTERNS], 1
    ).prod(axis=1)
    pattern_mask = pattern_mask[:, [PATTERNS.index(name) for name in free]]
    # The parameter vector holds the curve coefficients, then the log multiplier of each free weight.
    prior_mean = np.concatenate([curve, np.zeros(len(free))])
    precision = np.repeat([_CURVE_PULL, _WEIGHT_PULL], [3, len(free)])

    def compute_logits_and_jacobian(
        params: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = base_scores * np.exp(pattern_mask @ params[3:])
        evidence = np.bincount(example_idx, scores, n)
        features = np.column_stack([np.ones(n), np.log1p(evidence), length])
        partials = (
            np.bincount(example_idx, scores * mask, n) / (1 + evidence)
            for mask in pattern_mask.T
        )
        return features @ params[:3], np.column_stack(
            [features, *(params[1] * partial for partial in partials)]
        )

    def loss(params: np.ndarray) -> float:
        logits, _ = compute_logits_and_jacobian(params)
        return (np.logaddexp(0, logits) - toxic * logits).sum() + precision @ (
            params - prior_mean
        ) ** 2 / 2

    params = np.zeros_like(prior_mean)
    for _ in range(_MOST_STEPS):
        logits, jacobian = compute_logits_and_jacobian(params)
        probs = (1 + np.tanh(logits / 2)) / 2
        gradient = jacobian.T @ (probs - toxic) + precision * (params - prior_mean)
        fisher_info = jacobian.T * (probs * (1 - probs)) @ jacobian + np.diag(precision)
        step = np.linalg.solve(fisher_info, gradient)
        current_loss = loss(params)
        step /= np.abs(step[3:]).max(initial=1)
        while np.abs(step).max() > _TOLERANCE and loss(params - step) > current_loss:
            step /= 2
        params -= step
        if np.abs(step).max() <= _TOLERANCE:
            break
    factors = zip(free, np.exp(params[3:]).tolist())
    weights = {name: getattr(grammar, name) * factor for name, factor in factors}
    return params[:3].tolist(), replace(grammar, **weights)
