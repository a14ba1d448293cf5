"""Models of single groups, on made-up rows, and the jobs built on them."""

import random

import numpy as np
import pytest
from sigmill.operators.trees import bin_edges, binned, grow, leaf_values
from sigmill.plans import labels
from sigmill.plans.features import stratified_trade_split

SCHEMA = "symbol string, row_id long, features array<double>, label_code double"


def test_first_split_is_the_best_of_all():
    rng = np.random.default_rng(4)
    x = rng.integers(0, 9, (80, 3)).astype(float)
    x[rng.random(x.shape) < 0.2] = np.nan
    y = rng.random(80) + np.nan_to_num(x[:, 1]) * 0.3
    bins = binned(x, bin_edges(x))
    tree = grow(bins, y, np.ones(80), 1, 0.0, 1.0, None, rng)
    found = ((y - leaf_values(tree, bins)) ** 2).sum()
    errors = []
    for column in x.T:
        for cut in np.unique(column[~np.isnan(column)]).tolist() + [-1.0]:
            for missing in (False, True):
                left = np.where(np.isnan(column), missing, np.nan_to_num(column) <= cut)
                if left.any() and not left.all():
                    errors.append(sum(((y[s] - y[s].mean()) ** 2).sum() for s in (left, ~left)))
    assert found == pytest.approx(min(errors))
