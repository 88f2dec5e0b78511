"""Test salted aggregates and lookups where a hot key and the null key each hold a third of the rows."""

import pytest
from pyspark.sql import functions as F

from ballotlink.llm.salting import salted_lookup, with_group_aggregate
from tests.support import assert_rows_equal, make_df

SKEWED_ROWS = [
    *[(n, ("hot", None, f"k{n % 100}")[n % 3]) for n in range(600)],
    (0, "hot"),
    (None, "lone"),
]


@pytest.fixture
def rows(spark):
    return make_df(spark, "id long, key string", *SKEWED_ROWS)


@pytest.mark.parametrize(
    ("combine", "plainly"), [(F.min, min), (F.max, max), (F.sum, sum)]
)
def test_adds_group_aggregate_to_every_row(rows, combine, plainly):
    def expected_aggregate(key):
        ids = [
            id_ for id_, row_key in SKEWED_ROWS if row_key == key and id_ is not None
        ]
        return plainly(ids) if ids else None

    result_df = with_group_aggregate(rows, "key", "id", "value", combine, "id")
    assert_rows_equal(
        result_df, [(id_, key, expected_aggregate(key)) for id_, key in SKEWED_ROWS]
    )


def test_salted_lookup_returns_each_row_exactly_once(spark, rows):
    lookup = {"hot": 1, None: 2, "k5": 3, "unused": 4}
    lookup_df = make_df(spark, "key string, fact int", *lookup.items())
    result_df = salted_lookup(rows, lookup_df, ["key"], "id")
    assert_rows_equal(
        result_df, [(id_, key, lookup.get(key)) for id_, key in SKEWED_ROWS]
    )
