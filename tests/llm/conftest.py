from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def written_plans():
    """Capture the physical plan of every intermediate result written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
