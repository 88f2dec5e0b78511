"""Test the CLI in-process using the shared Spark session. The imported rows are synthetic."""

import shutil

import pytest

from ballotlink.cli import main
from ballotlink.jobs import JOBS
from ballotlink.layouts import PERSON_ID, REGISTRY_COLUMNS
from ballotlink.sources.tables import read_table
from ballotlink.streaming.collection import read_routed_profiles
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_jobs_with_options(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    assert all(name in listing for name in JOBS)
    assert "link_edit_distance [snapshot=1309] [max_distance=2]" in listing


def test_run_saves_report_under_job_name(small_data, store, out_dir):
    path_args = ["--data", small_data, "--out", out_dir]
    assert main(["run", "delivery_preview", *path_args, "--set", "size=2"]) == 0
    assert store.load("delivery_preview").count() == 2


def test_snapshot_option_preserves_leading_zero_and_rejects_unknown_label(
    small_data, store, out_dir
):
    path_args = ["--data", small_data, "--out", out_dir]
    assert (
        main(["run", "revalidate_delivery", *path_args, "--set", "snapshot=0309"]) == 0
    )
    assert (
        main(["run", "revalidate_delivery", *path_args, "--set", "snapshot=309"]) == 1
    )
    assert store.labels("retained_delivery") == ["0309"]


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ([], "not found"),
        (["--set", "rows=2"], "no option"),
        (["--set", "size=two"], "not JSON"),
    ],
)
def test_user_errors_print_message_and_return_nonzero_exit_code(
    tmp_path, capsys, settings, message
):
    assert main(["run", "delivery_preview", "--data", str(tmp_path), *settings]) == 1
    assert message in capsys.readouterr().err


def test_import_creates_input_table_from_csv(spark, tmp_path):
    file = tmp_path / "parties.csv"
    file.write_text("Party ID;Party\nPA;PARTIDO A\n")
    assert main(["import", "parties", str(file), "--data", str(tmp_path)]) == 0
    assert_rows_equal(
        read_table(spark, str(tmp_path), "parties"), [("PARTIDO A", "PA")]
    )


def test_import_overwrites_only_matching_snapshot(spark, tmp_path):
    file = tmp_path / "extract.csv"
    for label, person_id in (("0309", "01"), ("1209", "02"), ("1209", "03")):
        file.write_text(";".join(REGISTRY_COLUMNS).upper() + f"\n{person_id};;;;;;;\n")
        options = ["--data", str(tmp_path), "--set", f"snapshot_label={label}"]
        assert main(["import", "registry", str(file), *options]) == 0
    registry = read_table(spark, str(tmp_path), "registry")
    assert_rows_equal(
        registry.select("snapshot_label", PERSON_ID), [("0309", "01"), ("1209", "03")]
    )
    assert registry.select("row_id").distinct().count() == 2


def test_watch_processes_pending_inbox_files(
    spark, small_data, tmp_path, store, out_dir
):
    (tmp_path / "profiles").mkdir()
    shutil.copyfile(
        f"{small_data}/profiles.parquet", tmp_path / "profiles" / "first.parquet"
    )
    path_args = ["--data", small_data, "--inbox", str(tmp_path), "--out", out_dir]
    assert main(["watch", "registry_routing", *path_args]) == 0
    assert (
        read_routed_profiles(store).count()
        == read_table(spark, small_data, "profiles").count()
    )
