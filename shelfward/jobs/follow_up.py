"""Update the email and acknowledgement status of stored findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfward.operators.follow_up import (
    MESSAGE_ENTRY_COLUMNS,
    finding_status,
    build_message_entries,
    build_trial_messages,
)
from shelfward.policy import CRITICAL
from shelfward.runs import Run
from shelfward.scale.joins import lookup_join
from shelfward.schemas import BIGINT, FINDINGS, TEXT, TIMESTAMP, struct_of
from shelfward.sources.findings_table import FindingsTable
from shelfward.sources.publishing import VersionedFolder
from shelfward.sources.tables import literal_table

MESSAGE_SCHEMA = struct_of(
    message_id=BIGINT, run_timestamp=TIMESTAMP, trial_alias=TEXT, total_entries=BIGINT
)
ENTRY_SCHEMA = struct_of(
    message_id=BIGINT,
    **{name: FINDINGS[name].dataType for name in MESSAGE_ENTRY_COLUMNS},
)
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def merge_status_updates(findings_table: FindingsTable, updates: DataFrame) -> int:
    """Merge email and acknowledgement updates into the findings table and return the number of changed rows.

    Pass all updates for a finding in one batch: the latest one in the batch overwrites the stored status.
    """
    status = finding_status(updates).select(
        F.col("finding_id").alias("id"), F.struct("*").alias("new")
    )
    assignments = {
        name: F.when(F.col("new.decided"), F.col(f"new.{name}")).otherwise(F.col(name))
        for name in ("acknowledged", "acknowledged_by", "acknowledged_at")
    }
    assignments["email_sent"] = F.when(F.col("new.email_sent"), True).otherwise(
        F.col("email_sent")
    )
    return findings_table.update(status, assignments)


class Outbox:
    """File-based outbox of JSON messages, one per run and trial. Delivery is left to the email system.

    Each message is a single document in ``messages``, regardless of size. Its findings are JSON Lines
    records in ``entries`` with the same ``message_id``, stored contiguously and sorted by ID.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def send_latest_run(self, findings_table: FindingsTable) -> DataFrame:
        """Post the latest run's unsent findings, mark them as sent, and return the ``describe`` summary.

        Posting is idempotent and the sent flag is derived from the outbox, so a failure between the
        two steps neither loses nor duplicates a message.
        """
        run = findings_table.latest_run()
        if run is not None:
            self.post(findings_table.read_run(run), run)
            findings_table.update(
                self.entries(run).select("id"), {"email_sent": F.lit(True)}, run
            )
        return self.describe(run)

    def post(self, findings: DataFrame, run: Run) -> None:
        """Write messages for the run's unsent findings that are not already in the outbox."""
        unsent = findings.filter(~F.col("email_sent").eqNullSafe(True))
        new_findings = unsent.join(self.entries(run), "id", "left_anti")
        if new_findings.isEmpty():
            return
        messages = build_trial_messages(new_findings)
        with self._folder(run).next_version() as version:
            messages.select(*MESSAGE_SCHEMA.names).write.options(**_JSON_OPTIONS).json(
                f"{version.path}/messages"
            )
            entries = build_message_entries(new_findings, messages).orderBy(
                "message_id", "id"
            )
            entries.write.options(**_JSON_OPTIONS).json(f"{version.path}/entries")

    def messages(self, run: Run | None) -> DataFrame:
        """Return all messages posted for the run."""
        return self._read(run, "messages", MESSAGE_SCHEMA)

    def entries(self, run: Run | None) -> DataFrame:
        """Return the entries of all messages posted for the run."""
        return self._read(run, "entries", ENTRY_SCHEMA)

    def describe(self, run: Run | None) -> DataFrame:
        """Return one summary row per message with its trial, run, finding counts and finding ID range."""
        entry_stats = (
            self.entries(run)
            .groupBy("message_id")
            .agg(
                F.count("*").alias("findings"),
                F.count_if(F.col("severity") == CRITICAL).alias("critical"),
                F.min("id").alias("first_id"),
                F.max("id").alias("last_id"),
            )
        )
        headers = self.messages(run).select(
            "message_id", "trial_alias", "run_timestamp"
        )
        return lookup_join(headers, entry_stats, "message_id").drop("message_id")

    def _read(self, run: Run | None, subfolder: str, schema: StructType) -> DataFrame:
        paths = (
            [f"{version.path}/{subfolder}" for version in self._folder(run).published()]
            if run
            else []
        )
        if not paths:
            return literal_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .options(**_JSON_OPTIONS)
            .json(paths, mode="FAILFAST")
        )

    def _folder(self, run: Run) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/messages_{run.key}")
