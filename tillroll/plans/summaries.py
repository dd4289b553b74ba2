"""Logging helpers for DataFrame previews and row and column counts."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def log_preview(title: str, df: DataFrame, num_rows: int) -> None:
    """Log the schema and first ``num_rows`` rows untruncated. Reads no data if INFO is disabled."""
    if not log.isEnabledFor(logging.INFO):
        return
    preview = "\n".join(f"  {row.asDict()}" for row in df.take(num_rows))
    log.info(
        "%s has the schema %s and starts with:\n%s", title, df.schema.toDDL(), preview
    )


def log_shape(title: str, df: DataFrame) -> int:
    """Log the row and column counts and return the row count."""
    row_count = df.count()
    log.info("%s has %d rows and %d columns", title, row_count, len(df.columns))
    return row_count
