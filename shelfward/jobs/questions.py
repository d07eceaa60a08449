"""Answer ad hoc questions about the loaded tables with read-only SQL, citing the source rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfward.errors import InputError
from shelfward.functions.parsing import iso_date_sql
from shelfward.functions.sql_text import qualified_table_name, quote_identifier
from shelfward.policy import STRICT, Policy
from shelfward.runs import in_utc
from shelfward.sources.catalog import list_table_names


class Question(NamedTuple):
    """A question answered by filtering a single ``table``, aliased as ``t`` in the SQL expressions."""

    text: str
    table: str
    subject: str
    condition: str


# The most common questions from supply managers. They may use the parameters :today and :open_statuses.
PREDEFINED_QUESTIONS = (
    Question(
        "Which holdings have expired but are still marked usable?",
        "inventory",
        "t.lot_number",
        f"t.package_status = 'Usable' AND {iso_date_sql('t.expiration_date')} < :today",
    ),
    Question(
        "Which open orders draw on a lot that an inspection rejected?",
        "allocations",
        "t.order_id",
        """array_contains(:open_statuses, t.order_status) AND t.material_component_batch IN
           (SELECT DISTINCT batch_number FROM inspection_lots WHERE usage_decision_code = 'C')""",
    ),
    Question(
        "Which undelivered orders do sites expect within a week?",
        "distribution_orders",
        "t.order_number",
        f"""array_contains(:open_statuses, t.status) AND t.actual_delivery_date IS NULL
           AND datediff({iso_date_sql('t.requested_delivery_date')}, :today) BETWEEN 0 AND 7""",
    ),
    Question(
        "Which inspections have waited over 30 days for a decision?",
        "inspection_lots",
        "t.batch_number",
        f"t.usage_decision_code IS NULL AND datediff(:today, {iso_date_sql('t.start_date')}) > 30",
    ),
    Question(
        "On which shelf-life extensions does an authority have open questions?",
        "submissions",
        "t.clinical_study_v",
        "t.type_v = 'Shelf-Life Extension' AND t.submission_outcome = 'Questions Open'",
    ),
    Question(
        "Which visits are booked for a trial that inventory does not know?",
        "visits",
        "t.trial_alias",
        f"""{iso_date_sql('t.visit_date')} > :today
           AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT trial_alias FROM inventory) i
                           WHERE i.trial_alias = t.trial_alias)""",
    ),
    Question(
        "Which sites enroll this year in a country without a quoted shipping route?",
        "enrollment_rates",
        "t.site_id",
        """t.report_year = year(:today)
           AND NOT EXISTS (SELECT 1 FROM shipping_timelines s WHERE s.country_name = t.country)""",
    ),
    Question(
        "Which critical findings of the last run has nobody acknowledged?",
        "findings_history",
        "t.trial_alias",
        """t.severity = 'CRITICAL' AND t.acknowledged IS NOT TRUE
           AND t.run_timestamp = (SELECT max(run_timestamp) FROM findings_history)""",
    ),
)


class QueryRunner:
    """Runs queries against one catalog database using unqualified table names."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.spark = spark
        table_names = [
            row.table_name for row in list_table_names(spark, database).collect()
        ]
        if not table_names:
            raise InputError(f"database {database} has no tables to ask about")
        self._tables = ", ".join(
            f"{quote_identifier(name)} AS (SELECT * FROM {qualified_table_name(database, name)})"
            for name in table_names
        )

    def ask(self, query: str, **parameters: Any) -> DataFrame:
        """Run a query with ``:named`` parameters and return the result.

        The query is wrapped in a subquery, where Spark rejects statements that modify data. This prevents
        accidental writes but does not replace access control. An invalid query raises ``InputError``.
        """
        try:
            return self.spark.sql(
                f"WITH {self._tables} SELECT * FROM (\n{query}\n)", args=parameters
            )
        except AnalysisException as error:
            raise InputError(
                f"not a valid read-only query: {error.getMessage()}"
            ) from error

    def answer(
        self,
        as_of: datetime,
        questions: Iterable[Question] = PREDEFINED_QUESTIONS,
        policy: Policy = STRICT,
    ) -> DataFrame:
        """Return each question's matches with their ``subject``, source table and source row as JSON."""
        parameters = {
            "today": in_utc(as_of).date(),
            "open_statuses": F.lit(list(policy.open_statuses)),
        }
        answers = [
            self.ask(
                f"""SELECT :question AS question, {question.subject} AS subject, :source AS source_table,
                           to_json(struct(t.*)) AS cited_row
                    FROM {quote_identifier(question.table)} t WHERE {question.condition}""",
                question=question.text,
                source=question.table,
                **parameters,
            )
            for question in questions
        ]
        return reduce(DataFrame.unionByName, answers)
