"""Profile the raw table and split it into clean and quarantine tables."""

import dataclasses
import logging

from pyspark.sql import DataFrame

from tillroll.operators.cleaning import (
    clean_lines_sorted,
    cleaning_audit,
    rejected_lines,
)
from tillroll.operators.profiling import profile
from tillroll.plans.summaries import log_preview
from tillroll.plans.tables import CLEAN, PROFILE, REJECTED_LINES
from tillroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def store_profile(warehouse: Warehouse, raw_df: DataFrame) -> dict[str, int]:
    """Overwrite the data quality profile and return its sixteen metrics."""
    warehouse.replace(PROFILE, profile(raw_df))
    metrics = dict(warehouse.read(PROFILE).collect())
    log.info("Raw profile: %s", metrics)
    return metrics


def store_clean_table(warehouse: Warehouse, raw_df: DataFrame) -> dict[str, int]:
    """Overwrite the clean table and return the raw, clean and removed row counts."""
    table_without_sort = dataclasses.replace(CLEAN, sort_by=())
    warehouse.replace(table_without_sort, clean_lines_sorted(raw_df))
    clean_df = warehouse.read(CLEAN)
    counts = cleaning_audit(raw_df, clean_df).first().asDict()
    log.info("Cleaning: %s", counts)
    log_preview("The clean table", clean_df, 10)
    return counts


def store_rejected_lines(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Overwrite the quarantine table with the rows rejected during cleaning."""
    warehouse.replace(REJECTED_LINES, rejected_lines(raw_df))
