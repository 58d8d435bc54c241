"""Property-based tests comparing the array UDFs with reference implementations."""

from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions import series

COUNTS = st.integers(-20, 200) | st.integers(-(2**62), 2**62)
hypothesis_settings = settings(deadline=None, database=None, max_examples=200)


def batches(elements, longest=40):
    return st.lists(
        st.lists(elements, min_size=1, max_size=longest), min_size=1, max_size=4
    )


def run(udf, batch, *constants):
    # Prepend a dummy series and slice it off, since Arrow batches can have a non-zero offset.
    arrays = pa.array([[0], *batch], pa.list_(pa.int64()))[1:]
    return udf.func(arrays, *(pa.array([value]) for value in constants)).to_pylist()


@hypothesis_settings
@given(batches(COUNTS))
def test_steps_since_half(batch):
    def search_backward(counts, idx):
        matching_steps = (
            step for step in range(1, idx + 1) if 2 * counts[idx - step] <= counts[idx]
        )
        return next(matching_steps, None)

    expected = [
        [search_backward(counts, idx) for idx in range(len(counts))] for counts in batch
    ]
    assert run(series.steps_since_half, batch) == expected


@hypothesis_settings
@given(batches(COUNTS | st.none()))
def test_steps_until_reached(batch):
    def search_forward(target, later_counts):
        reached = [
            None not in (count, target) and count >= target for count in later_counts
        ]
        return reached.index(True) + 1 if any(reached) else None

    expected = [
        [search_forward(c, counts[idx + 1 :]) for idx, c in enumerate(counts)]
        for counts in batch
    ]
    assert run(series.steps_until_reached, batch) == expected


@hypothesis_settings
@given(batches(st.integers(-(10**6), 10**6) | st.none()))
def test_exponential_smoothing(batch):
    for changes, smoothed in zip(
        batch, run(series.smooth_exponentially, batch, 0.25), strict=True
    ):
        level = None
        for change, actual in zip(changes, smoothed, strict=True):
            if change is not None:
                level = change if level is None else 0.25 * change + 0.75 * level
            assert actual == pytest.approx(level, abs=1e-6)


@hypothesis_settings
@given(batches(COUNTS, longest=12))
def test_isotonic_regression_matches_min_max_formula(batch):
    def compute_fitted_value(counts, idx):
        return max(
            min(
                Fraction(sum(counts[i:j]), j - i)
                for j in range(idx + 1, len(counts) + 1)
            )
            for i in range(idx + 1)
        )

    expected = [
        [float(compute_fitted_value(counts, idx)) for idx in range(len(counts))]
        for counts in batch
    ]
    assert run(series.closest_rising, batch) == expected
