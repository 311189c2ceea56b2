from __future__ import annotations

import numpy as np
import pytest

from shelfmatch.learning.active import fit_local_logistic
from shelfmatch.plans import sql
from tests.samples import make_edge_case_tables, write_tables


@pytest.mark.parametrize("share", [0, 0.4, 1])
def test_logistic_fit_minimizes_regularized_loss_even_with_single_class(share):
    rng = np.random.default_rng(1)
    features = np.column_stack([np.ones(50), rng.normal(size=(50, 3))])
    labels = rng.random(50) < share
    weights = fit_local_logistic(features, labels, penalty=0.1)
    assert features.T @ (
        labels - 1 / (1 + np.exp(-features @ weights))
    ) == pytest.approx(0.1 * weights)
