"""Test the supplementary delivery for candidates without a usable ID.

Expected results were computed by hand. All people are fictional.
"""

import csv
from pathlib import Path

from ballotlink.layouts import PROFILE_COLUMNS
from ballotlink.plans import supplement
from tests.support import assert_rows_equal, write_tables
from tests.worked import WITHHELD_ID, listed, row

PAGE = "rede.example/one"
OTHER = "rede.example/two"


def test_supplementary_delivery_outcomes_and_outputs(spark, tmp_path, store, out_dir):
    registry_rows = [
        listed("1", "ANA"),
        listed("1", "ANA VEL"),
        listed("2", "BIA", day="1209"),
        listed(WITHHELD_ID, "BIA"),
        listed(WITHHELD_ID, "CAU"),
        listed(None, "DUDA"),
        listed("3", "EDU", status="INAPTO"),
        listed(None, "EDU"),
        listed("4", "FIA"),
        listed("4", "FIA"),
        listed("5", "FIA"),
        listed(None, "S"),
        listed("6", "GIL"),
        listed(None, "GIL"),
    ]
    profile_rows = [
        row("Anna", url="ne"),
        row("Ana Vel", url=f"https://www.{PAGE}/"),
        row("Ana", url=PAGE),
        *[row("Bia", url=url) for url in (PAGE, OTHER)],
        row("Cau", url="junk"),
        *[row(name, url=PAGE) for name in ("Edu", "Fia", "S", "Gil")],
    ]
    data_dir = write_tables(
        tmp_path / "data", {"registry": registry_rows, "profiles": profile_rows}
    )
    expected = [
        (1, "1", "released", 3, 1, 2, f"https://www.{PAGE}/"),
        (3, "2", "review", 2, 2, None, None),
        (5, None, "no_page", 1, 0, None, None),
        (6, None, "not_found", 0, 0, None, None),
        (7, "3", "denied", 1, 1, None, None),
        (9, "4", "review", 1, 1, None, None),
        (12, None, "not_found", 0, 0, None, None),
    ]
    assert_rows_equal(
        supplement.supplementary_delivery(spark, data_dir, out_dir), expected
    )

    def read_csv_export(name, *columns):
        csv_texts = [
            file.read_text() for file in Path(store.folder(name, "1309")).glob("*.csv")
        ]
        records = [
            record for text in csv_texts for record in csv.DictReader(text.splitlines())
        ]
        return [[record[column] for column in columns] for record in records]

    released_df = store.load(supplement.SUPPLEMENT_TABLE, "1309")
    assert released_df.columns == [*PROFILE_COLUMNS, "person_id", "candidate_key"]
    assert read_csv_export(
        supplement.SUPPLEMENT_EXPORT_PATH, "figure_name", "person_id"
    ) == [["Ana Vel", "1"]]
    assert_rows_equal(
        read_csv_export(supplement.REVIEW_SHEET_EXPORT_PATH, "candidate_key", "row_id"),
        ["34", "35", "98"],
    )
    open_cases_df = store.load(supplement.OPEN_CASES_TABLE, "1309").select(
        "nm_candidato"
    )
    assert_rows_equal(open_cases_df, [["CAU"], ["DUDA"], ["S"]])
    assert not store.labels("exports/comma_csv") and not store.labels(
        "exports/review_sheet"
    )
