import math
import random

import pyarrow as pa
import pytest

from tickerloom.llm.calibration import calibrate
from tickerloom.llm.transducers import PATTERNS, Grammar


def test_recovers_true_curve_and_weights_from_synthetic_labels():
    rng = random.Random(1)
    true_grammar = Grammar(2.0, 6.0, 0.5, 0.3, 0.6)
    rows = []
    for _ in range(60_000):
        length = rng.uniform(0, 3)
        evidence = 0
        matches = []
        for _ in range(rng.randrange(3)):
            pattern_bits, strength = rng.sample(
                range(len(PATTERNS)), rng.randrange(3)
            ), rng.uniform(0.5, 2)
            evidence += strength * math.prod(
                getattr(true_grammar, PATTERNS[bit]) for bit in pattern_bits
            )
            matches.append(
                {
                    "patterns": sum(1 << bit for bit in pattern_bits),
                    "strength": strength,
                }
            )
        probability = 1 / (1 + math.exp(2 - 3 * math.log1p(evidence) + 0.5 * length))
        rows.append(
            {"toxic": rng.random() < probability, "length": length, "matches": matches}
        )

    curve, grammar = calibrate(pa.Table.from_pylist(rows), (-4, 5, 0), Grammar())
    assert curve == pytest.approx([-2, 3, -0.5], rel=0.1)
    assert vars(grammar) == pytest.approx(vars(true_grammar), rel=0.1)
    assert (
        calibrate(pa.Table.from_pylist(rows), (-4, 5, 0), Grammar(), free=())[1]
        == Grammar()
    )
