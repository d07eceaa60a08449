"""Streaming ingestion of CSV extracts into a table."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfward.functions.parsing import ColumnParser
from shelfward.sources.csv_extract import profile_of, to_rows
from shelfward.sources.csv_records import join_lines, read_lines
from shelfward.streaming.batches import Feed, append_batch

log = logging.getLogger(__name__)

INGESTED_ROWS = "rows"


def start_extract_ingest(
    feed: Feed, schema: Mapping[str, ColumnParser]
) -> StreamingQuery:
    """Append the records of each incoming CSV file to ``INGESTED_ROWS``, exactly once.

    ``schema`` maps column names, in file order, to their parsers. Every file must start with a header.
    Malformed records (too many fields or an unclosed quote) are dropped. Each batch logs the number
    of malformed records and the number of multiline records it reassembled.
    """

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        records_df = join_lines(lines_df)
        profile = profile_of(records_df, list(schema))
        log.log(
            logging.WARNING if profile.faulty_records else logging.INFO,
            "batch %d: %s",
            batch_id,
            profile.outcome(),
        )
        parsed_df = to_rows(records_df, list(schema)).select(
            *(parse(name).alias(name) for name, parse in schema.items())
        )
        append_batch(feed.table(INGESTED_ROWS), parsed_df, batch_id)

    return feed.start(
        read_lines(feed.reader(), feed.incoming).writeStream.foreachBatch(process_batch)
    )
