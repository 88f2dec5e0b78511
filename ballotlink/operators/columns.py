"""Column operators for conforming DataFrames to a common schema.

Spark ignores unknown names in ``drop`` and ``withColumnsRenamed``; these operators raise instead.
"""

import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct
from pyspark.sql.types import DoubleType, FloatType, StructType

from ballotlink.errors import SchemaError
from ballotlink.functions.values import whole_number_text


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark reads it literally, even with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def require_columns(
    rows: DataFrame, names: Iterable[str], what: str = "the table"
) -> None:
    """Raise a :class:`SchemaError` listing the missing columns, if there are any."""
    existing = rows.columns
    missing = [name for name in names if name not in existing]
    if missing:
        raise SchemaError(f"{what} lacks the columns {missing}; it has {existing}")


def conform_to_template(
    rows: DataFrame, template: Sequence[str], what: str = "the table"
) -> DataFrame:
    """Select the template's columns in order, dropping all others."""
    require_columns(rows, template, what)
    return rows.selectExpr(*map(quoted, template))


def drop_columns(rows: DataFrame, *columns: str | int) -> DataFrame:
    """Drop columns by name or zero-based position."""
    names = [
        rows.columns[column] if isinstance(column, int) else column
        for column in columns
    ]
    require_columns(rows, names)
    return rows.drop(*names)


def rename_columns(
    rows: DataFrame, names: Mapping[str, str] | Sequence[str]
) -> DataFrame:
    """Rename columns using an old-to-new mapping, or rename all of them by position."""
    if isinstance(names, Mapping):
        require_columns(rows, names)
        names = [names.get(column, column) for column in rows.columns]
    if not len(set(names)) == len(names) == len(rows.columns):
        raise SchemaError(
            f"{list(names)} does not give each of {rows.columns} a name of its own"
        )
    return rows.toDF(*names)


def apply_aliases(rows: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Populate each missing column from its first available alias, then drop that alias."""
    existing = rows.columns
    source_cols = {}
    for name, candidates in aliases.items():
        found = [alias for alias in candidates if alias in existing]
        if found and name not in existing:
            source_cols[name] = found[0]
    filled = rows.withColumns(
        {name: col(quoted(alias)) for name, alias in source_cols.items()}
    )
    return filled.drop(*source_cols.values())


def clean_names(headers: Iterable[str]) -> list[str]:
    """Normalize headers to unaccented snake_case, suffixing duplicates with ``_2``, ``_3``, etc."""
    cleaned: list[str] = []
    for header in headers:
        decomposed = unicodedata.normalize("NFKD", header)
        unaccented = "".join(
            char for char in decomposed if not unicodedata.combining(char)
        )
        spaced = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", unaccented)
        base_name = "_".join(re.findall(r"[^\W_]+", spaced.lower())) or "x"
        name, suffix = base_name, 1
        while name in cleaned:
            suffix += 1
            name = f"{base_name}_{suffix}"
        cleaned.append(name)
    return cleaned


def clean_column_names(rows: DataFrame) -> DataFrame:
    """Normalize all column names with :func:`clean_names`."""
    return rows.toDF(*clean_names(rows.columns))


def cast_all_to_string(rows: DataFrame) -> DataFrame:
    """Cast every column to string, preserving nulls. A spreadsheet's 500.0 becomes ``500``."""
    columns = {}
    for field in rows.schema:
        value = col(quoted(field.name))
        columns[field.name] = value.cast("string")
        if isinstance(field.dataType, DoubleType | FloatType):
            columns[field.name] = coalesce(
                whole_number_text(value), columns[field.name]
            )
    return rows.select(*alias_columns(columns))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter on it, including the null checks it
    infers for joins, but does not inline through a generator. The values are projected before the
    generator, where a single lambda would force the whole expression into interpreted mode.
    """
    computed = rows.select("*", struct(*alias_columns(columns)).alias("_computed"))
    return computed.select("*", inline(array("_computed"))).drop("_computed")


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression with one row per record; values are literals or expressions."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    if not rows:
        nulls = {field.name: lit(None).cast(field.dataType) for field in schema}
        return spark.range(1).select(*alias_columns(nulls)).limit(0)
    columns = [pa.array(values) for values in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)
