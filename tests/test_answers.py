"""Tests for extension verdicts and ad hoc queries, which must cite their supporting evidence."""

import json

import pytest

from shelfward.errors import InputError
from shelfward.jobs.questions import PREDEFINED_QUESTIONS, QueryRunner
from shelfward.operators.extension import expiring_lots, extension_verdicts
from shelfward.plans import catalog, extension, extension_sql
from shelfward.plans.shared_sql import INVENTORY_CTE, TODAY
from shelfward.sources.catalog import replace_table
from tests.support import (
    NOW,
    assert_matches_sql,
    get_data_folder,
    holding,
    collect_sorted_rows,
    run_sql,
    make_supply_tables,
    table,
)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_extension_verdicts_match_sql(spark, odd_folder, tables):
    folder = odd_folder if tables == "odd" else get_data_folder(tables)
    verdicts_df = extension.extension_verdicts(spark, folder)
    assert_matches_sql(
        verdicts_df.drop("explanation"),
        extension_sql.VERDICTS_WITHOUT_EXPLANATION,
        folder,
    )


def test_verdict_explanation_cites_evidence_or_reports_it_missing(spark):
    inventory = [
        holding("L1", "2025-11-28", country="Aland"),
        holding("L2", "2025-11-01", material_number=None),
    ]
    verdicts_df = extension_verdicts(
        expiring_lots(make_supply_tables(spark, inventory=inventory).inventory, NOW),
        table(
            spark,
            "material_number string, batch_number string, inspection_type string, start_date string",
            [("M", "L0", "Re-evaluation", "2024-05-06")],
        ),
        table(
            spark,
            "filename_v string, clinical_study_v string, country string, type_v string, status_v string, "
            "submission_outcome string, approved_date_c string",
            [
                (
                    "dossier.pdf",
                    "T",
                    "Aland",
                    "Shelf-Life Extension",
                    "Approved",
                    None,
                    "2025-02-03",
                )
            ],
        ),
        table(
            spark,
            "country_name string, ip_timeline string",
            [("Aland", "10-14 days by road")],
        ),
        NOW,
    )
    assert collect_sorted_rows(
        verdicts_df, "lot_number", "verdict", "failed_checks", "explanation"
    ) == [
        (
            "L1",
            "YES",
            [],
            "The material was last re-evaluated on 2024-05-06. Submission dossier.pdf was approved on 2025-02-03. "
            "14 days are left and the lead time is 14 days.",
        ),
        (
            "L2",
            "NO",
            ["technical", "regulatory", "logistics"],
            "No re-evaluation of the material is on record. No submission is approved in this country (0 filed). "
            "-13 days are left and the lead time is not on record.",
        ),
    ]


@pytest.fixture
def desk(spark, database):
    replace_table(
        table(spark, "lot string, qty int", [("L1", 5), ("it's", 7)]), database, "lots"
    )
    return QueryRunner(spark, database)


def test_query_resolves_unqualified_table_names(desk):
    query = "WITH one AS (SELECT * FROM lots WHERE lot = :lot) SELECT qty FROM one -- a comment"
    assert collect_sorted_rows(desk.ask(query, lot="it's")) == [(7,)]


def test_rejects_write_statements_and_invalid_queries(spark, desk, database):
    lots = f"{database}.lots"
    for statement in [
        f"DROP TABLE {lots}",
        f"INSERT INTO {lots} VALUES ('x', 1)",
        f"SELECT 1); DROP TABLE {lots}; SELECT (1",
        f"WITH x AS (SELECT 'x', 1) INSERT OVERWRITE {lots} SELECT * FROM x",
        "SELECT colour FROM lots",
    ]:
        with pytest.raises(InputError, match="not a valid read-only query"):
            desk.ask(statement)
    assert spark.table(lots).count() == 2


def test_predefined_questions_cite_source_rows(spark, odd_folder):
    answers = catalog.adhoc_catalog_questions(spark, odd_folder).collect()
    assert len({answer.question for answer in answers}) >= len(PREDEFINED_QUESTIONS) - 1

    expired = [answer for answer in answers if answer.source_table == "inventory"]
    sql = f"WITH {INVENTORY_CTE} SELECT lot_number FROM held WHERE package_status = 'Usable' AND expiry_date < {TODAY}"
    assert len(expired) == len(run_sql(sql, odd_folder))
    assert all(
        json.loads(answer.cited_row).get("lot_number") == answer.subject
        for answer in expired
    )
