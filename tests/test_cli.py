"""End-to-end CLI tests, from a folder of extracts to reports and messages."""

import shutil

import pyarrow.parquet as pq
import pytest

from shelfward.cli import main
from shelfward.cli.parameters import parse_plan_arguments
from shelfward.errors import InputError
from shelfward.plans.demand import visit_demand_forecast
from shelfward.plans.history import findings_lookup
from shelfward.schemas import FINDING_UPDATES
from tests.support import NOW, get_data_folder, table, update

EXTRACTS = {
    "reserved-lots.csv": "material_component_batch,trial_alias,material_description,order_id,order_status\n"
    "L1,T,Tablets,1001,Created\n",
    "inventory.csv": "lot_number,expiration_date,warehouse_name,actual_qty,trial_alias,description\n"
    "L1,2025-12-01,North,0.5,T,Tablets\n",
    "visits.csv": "Trial Alias,patient,visit_date\nT,7,2025-11-01\n",
}


@pytest.mark.parametrize(
    ("job", "source", "output"),
    [
        ("monitor", "visits", "reports/report_20251113_080000_batch000000000"),
        ("expiry-alerts", "allocations", "expiry_alerts"),
        ("monthly-demand", "visits", "monthly_demand"),
        ("escalations", "finding_updates", "escalations"),
    ],
)
def test_stream_command_starts_job_by_name(
    spark, database, tmp_path, job, source, output
):
    data = get_data_folder("sf0.001")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    shutil.copy(f"{data}/{source}.parquet", incoming)
    if job == "escalations":
        history_args = ["--history", f"{data}/findings_history.parquet"]
        assert (
            main(["setup", *history_args, "--database", database, "--allow-long-text"])
            == 0
        )
    options = [
        "--data",
        data,
        "--database",
        database,
        "--as-of",
        "2025-11-13T08:00",
        "--lenient",
        "--allow-long-text",
    ]
    assert main(["stream", job, str(incoming), str(tmp_path / "output"), *options]) == 0
    assert list((tmp_path / "output" / output).rglob("part-*"))


def test_failed_file_or_missing_folder_returns_nonzero_exit_code(
    spark, database, tmp_path
):
    (tmp_path / "good.csv").write_text("a\n1\n")
    (tmp_path / "empty.csv").touch()
    assert main(["load", str(tmp_path), "--database", database]) == 1
    assert spark.table(f"{database}.good").count() == 1
    assert (
        main(
            [
                "run-from-csv",
                str(tmp_path / "absent"),
                "--database",
                database,
                "--reports",
                str(tmp_path),
            ]
        )
        == 1
    )


def test_query_command_runs_plan_by_name(spark, capsys):
    assert (
        main(
            [
                "query",
                "expiry_alerts",
                get_data_folder("sf0.001"),
                "as_of=2025-11-13T08:00",
            ]
        )
        == 0
    )
    assert "EXPIRY_ALERT" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "stock_by_location",
                get_data_folder("sf0.001"),
                "as_of=2025-11-13",
            ]
        )
        == 1
    )


def test_plan_arguments_are_parsed_to_declared_types():
    args = [
        "since=2025-11-13T08:00Z",
        "trial=",
        "severities=HIGH,MEDIUM",
        "acknowledged=false",
    ]
    expected = {
        "since": NOW,
        "trial": None,
        "severities": ("HIGH", "MEDIUM"),
        "acknowledged": False,
    }
    assert parse_plan_arguments(findings_lookup, args) == expected | {
        "until": None,
        "alert_type": None,
    }


def test_plan_arguments_do_not_default_to_sample_data_values():
    assert set(parse_plan_arguments(findings_lookup, []).values()) == {None}
    with pytest.raises(InputError, match="needs a time for .'cutoff'."):
        parse_plan_arguments(visit_demand_forecast, [])


@pytest.mark.parametrize("plan", ["table_scan"])
def test_plan_cleans_up_temporary_database_and_preserves_input(spark, tmp_path, plan):
    for name in ("inventory", "findings_history"):
        shutil.copy(f"{get_data_folder('sf0.001')}/{name}.parquet", tmp_path)
    databases_before = spark.catalog.listDatabases()
    assert main(["query", plan, str(tmp_path)]) == 0
    assert (
        spark.catalog.listDatabases() == databases_before
        and len(list(tmp_path.glob("*.parquet"))) == 2
    )
