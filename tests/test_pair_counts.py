"""Tests for matching-pair counts against a brute-force cross join. All names are synthetic."""

import random
from collections import Counter
from functools import partial
from hashlib import shake_128

import pytest

from ballotlink.models.field_weights import match_weights_em
from ballotlink.operators import pair_counts
from ballotlink.plans.blocking import blocking_rule_search
from tests.support import make_df, write_tables
from tests.test_sifting import measure_shuffle_bytes
from tests.worked import listed

NAMES = [shake_128(str(n).encode()).hexdigest(500) for n in range(200)]


@pytest.fixture
def long_names(tmp_path):
    fields = {
        "nome_urna": "ANA",
        "figure_id": "1",
        "district_id": "Sul",
        "office_title": "Senador",
    }
    profiles = [{"figure_name": name, **fields} for name in NAMES]
    return write_tables(
        tmp_path, {"profiles": profiles, "registry": [listed("1", "ANA")]}
    )


@pytest.mark.parametrize("task_groups", [70, 10_000])
@pytest.mark.parametrize("sets", [range(1, 8), range(4, 8)])
def test_pair_counts_are_exact_for_skewed_and_rare_values(
    spark, monkeypatch, task_groups, sets
):
    monkeypatch.setattr(pair_counts, "TASK_GROUPS", task_groups)
    rng = random.Random(1)
    values = [None, "", "a", "a", "a", "b"]
    left, right = (
        [tuple(rng.choices(values, k=3)) for _ in range(40)] for _ in range(2)
    )

    def compute_expected(mask):
        def get_join_key(row):
            return tuple(value for bit, value in enumerate(row) if mask >> bit & 1)

        pairs_per_key = Counter(
            get_join_key(a)
            for a in left
            for b in right
            if get_join_key(a) == get_join_key(b)
        )
        sizes = [size for key, size in pairs_per_key.items() if None not in key]
        return sum(sizes), max(sizes)

    input_dfs = [
        make_df(spark, "x string, y string, z string", *rows) for rows in (left, right)
    ]
    actual = pair_counts.count_pairs(*input_dfs, ["x", "y", "z"], sets)
    assert actual == {mask: compute_expected(mask) for mask in sets}


def test_names_are_not_shuffled_once_per_blocking_rule(spark, long_names):
    job = partial(blocking_rule_search, spark, long_names)
    assert measure_shuffle_bytes(spark, job) < 3 * sum(map(len, NAMES))


def test_names_are_not_shuffled_once_per_em_field_subset(spark, long_names):
    job = partial(match_weights_em, spark, long_names)
    assert measure_shuffle_bytes(spark, job) < 2 * sum(map(len, NAMES))
