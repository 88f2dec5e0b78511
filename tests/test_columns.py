"""Tests for the column operators that conform DataFrames to a common schema."""

import pytest

from ballotlink.errors import SchemaError
from ballotlink.operators import columns
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def rows(spark):
    return make_df(spark, "a string, `b.c` string, d string", ("1", "2", "3"))


def test_conform_selects_columns_in_template_order(rows):
    assert_rows_equal(columns.conform_to_template(rows, ["d", "b.c"]), [("3", "2")])


def test_drops_and_renames_columns_by_name_or_position(rows):
    assert columns.drop_columns(rows, 1, "d").columns == ["a"]
    assert columns.rename_columns(rows, {"a": "d", "d": "a"}).columns == [
        "d",
        "b.c",
        "a",
    ]
    assert columns.rename_columns(rows, ["x", "y", "z"]).columns == ["x", "y", "z"]


@pytest.mark.parametrize(
    "change",
    [
        lambda df: columns.conform_to_template(df, ["a", "nowhere"]),
        lambda df: columns.drop_columns(df, "nowhere"),
        lambda df: columns.rename_columns(df, {"nowhere": "x"}),
        lambda df: columns.rename_columns(df, {"a": "d"}),
        lambda df: columns.rename_columns(df, ["x"]),
    ],
)
def test_unknown_or_conflicting_names_raise_schema_error(rows, change):
    with pytest.raises(SchemaError):
        change(rows)


def test_alias_applies_only_when_target_column_is_missing(rows):
    aliases = {"a": ["d"], "x": ["nowhere", "b.c"], "y": ["b.c"], "z": ["nowhere"]}
    aliased_df = columns.apply_aliases(rows, aliases)
    assert aliased_df.first().asDict() == {"a": "1", "d": "3", "x": "2", "y": "2"}


def test_clean_names_are_unique_snake_case():
    headers = [
        "NR_CPF",
        "Eleição (ano)",
        "nomeUrna",
        "a_2",
        "a",
        "A",
        " a ",
        "",
        "url1",
    ]
    expected = [
        "nr_cpf",
        "eleicao_ano",
        "nome_urna",
        "a_2",
        "a",
        "a_3",
        "a_4",
        "x",
        "url1",
    ]
    assert columns.clean_names(headers) == expected


def test_casts_spreadsheet_numbers_to_plain_strings(spark):
    df = make_df(
        spark, "n double, i int, t string", (500.0, 7, "007"), (0.5, None, None)
    )
    assert_rows_equal(
        columns.cast_all_to_string(df), [("500", "7", "007"), ("0.5", None, None)]
    )


def test_union_aligns_columns_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, "a string, b string", ("1", "2"))
    second_df = make_df(spark, "c string, a string", ("3", "4"))
    union_df = columns.union_by_name(first_df, second_df, first_df)
    assert_rows_equal(union_df, [("1", "2", None), ("4", None, "3"), ("1", "2", None)])
