import itertools
import random
import statistics

import pytest

from samecar.operators import medians
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize("most_in_one_sort", [0, 20, medians.MOST_VALUES_IN_ONE_SORT])
def test_medians_are_exact_with_and_without_hot_keys(
    spark, monkeypatch, most_in_one_sort
):
    monkeypatch.setattr(medians, "MOST_VALUES_IN_ONE_SORT", most_in_one_sort)
    randint = random.Random(2).randint
    samples = [
        [5],
        [1023, 1024],
        [-1, 0],
        [-(10**15), 10**15],
        [7, 7, 7, 9],
        [7, 7, 9, 9],
        [90_000] * 5000 + [1],
    ]
    samples += [
        [randint(-bound, bound) for _ in range(size)]
        for size in range(1, 40)
        for bound in (3, 5000)
    ]
    rows = [
        (key, [None, *values[offset::3]])
        for key, values in enumerate(samples)
        for offset in range(3)
    ]
    df = make_df(
        spark, [*rows, (0, None), (-1, [None]), (-2, None)], "key int, ms array<long>"
    )
    expected = [
        (key, len(values), sum(values), float(statistics.median(values)))
        for key, values in enumerate(samples)
    ]
    assert_same_rows(
        medians.exact_medians(df, ["key"], "ms").collect(), expected, tolerance=0
    )
