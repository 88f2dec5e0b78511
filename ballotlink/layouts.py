"""Column groups and table schemas. Identifiers are strings to preserve leading zeros."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ballotlink.errors import SchemaError

PERSON_ID = "nr_cpf_candidato"

# Columns that identify the candidacy in a collected row. Despite their names, district_id holds
# a state name and figure_id a ballot number.
CANDIDACY_COLUMNS = (
    "district_id",
    "ocd_id",
    "district_type",
    "office_title",
    "figure_name",
    "nome_urna",
    "figure_id",
    "party_id",
)
BACKLOG_COLUMNS = (*CANDIDACY_COLUMNS, "url")
PROFILE_COLUMNS = (*BACKLOG_COLUMNS, "district_name", "party")
DELIVERY_COLUMNS = (*PROFILE_COLUMNS, PERSON_ID)

# Lineage columns for the unioned batches, which also define the row order.
SOURCE_COLUMNS = ("source_rank", "source_id", "record_no")

REGISTRY_COLUMNS = (
    PERSON_ID,
    "nr_candidato",
    "nm_candidato",
    "nm_urna_candidato",
    "nm_ue",
    "ds_cargo",
    "nm_partido",
    "ds_situacao_candidatura",
)


def build_schema(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema from names or ``(name, type)`` pairs. Bare names become string columns."""
    typed_columns = [
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    ]
    return StructType(
        [StructField(name, data_type) for name, data_type in typed_columns]
    )


def validate_schema(actual: StructType, expected: StructType, what: str) -> None:
    """Raise :class:`SchemaError` if an expected column is missing or has the wrong type."""

    def get_column_types(schema: StructType) -> dict[str, str]:
        # Whether a Parquet timestamp is read with or without a time zone depends on the session.
        return {f.name: f.dataType.simpleString().removesuffix("_ntz") for f in schema}

    actual_types = get_column_types(actual)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in get_column_types(expected).items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaError(
            f"{what} does not have its declared layout: {'; '.join(mismatches)}"
        )


_ROW_ID_FIELD = ("row_id", LongType())

DELIVERY_SCHEMA = build_schema(*DELIVERY_COLUMNS)
BACKLOG_SCHEMA = build_schema(*BACKLOG_COLUMNS)
STACKED_PROFILES_SCHEMA = build_schema(
    ("source_rank", IntegerType()),
    ("source_id", LongType()),
    ("record_no", IntegerType()),
    *PROFILE_COLUMNS,
)

TABLE_SCHEMAS = {
    "registry": build_schema(_ROW_ID_FIELD, "snapshot_label", *REGISTRY_COLUMNS),
    "profiles": build_schema(
        _ROW_ID_FIELD, *PROFILE_COLUMNS, ("collected_at", TimestampNTZType())
    ),
    "legacy_profiles": build_schema(
        _ROW_ID_FIELD,
        "state",
        "ocd_id",
        "district_type",
        "title",
        "nome_completo",
        "nome_urna",
        "numero",
        "sigla_partido",
        "nome_partido",
        "url",
    ),
    "late_profiles": build_schema(
        _ROW_ID_FIELD,
        "ano_eleicao",
        "nome_ue",
        "nr_candidato",
        "sg_partido",
        "nm_partido",
        "ds_cargo",
        "nm_candidato",
        "nm_urna_candidato",
        "url1",
    ),
    "batch_files": build_schema(
        ("file_id", LongType()),
        "file_name",
        ("modified_at", TimestampNTZType()),
        "file_text",
    ),
    "delivered": build_schema(_ROW_ID_FIELD, *DELIVERY_COLUMNS),
    "corrections": build_schema(
        _ROW_ID_FIELD, *DELIVERY_COLUMNS, ("corrected_at", TimestampNTZType())
    ),
    "reviews": build_schema(
        _ROW_ID_FIELD,
        "sheet",
        *DELIVERY_COLUMNS,
        ("dup", DoubleType()),
        "correcao",
        ("reviewed_at", TimestampNTZType()),
    ),
    "match_labels": build_schema(
        ("label_id", LongType()),
        ("profile_row_id", LongType()),
        ("registry_row_id", LongType()),
        ("is_match", BooleanType()),
    ),
    "districts": build_schema("state", "ocd_id", "district_type", "title"),
    "states": build_schema("sigla", "uf"),
    "parties": build_schema("party", "party_id"),
}
