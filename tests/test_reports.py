"""Test the JSON report and bucket export by parsing their output with the standard library JSON parser."""

import json
from pathlib import Path

import pytest

from shelfward.operators.alerts import detect_alerts
from shelfward.operators.expiry import expiry_alerts
from shelfward.operators.shortfall import shortfall_predictions
from shelfward.plans import steps
from shelfward.schemas import FINDINGS
from tests.support import make_allocation_row, holding, make_supply_tables, table

NO_ALERTS = {"critical": [], "high": [], "medium": []}


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


@pytest.fixture
def tables(spark):
    inventory = [holding(expires="2025-12-14", qty="2.5", warehouse='治験 "W"\n')]
    return make_supply_tables(
        spark, [make_allocation_row(order=None, trial_alias=None)], inventory
    )


def test_page_alert_counts_match_summary(spark, odd_folder):
    pages = [
        json.loads(row.page)
        for row in steps.alert_bucket_collect(spark, odd_folder).collect()
    ]
    assert len(pages) == 7
    for page in pages:
        for severity in NO_ALERTS:
            assert (
                len(
                    page["expiry_alerts"][severity]
                    + page["shortfall_predictions"][severity]
                )
                == page["summary"][severity]
                > 0
            )
