"""Tests for job log output."""

import logging

import pytest
from pyspark.sql import functions as F

from tests.samples import SAMPLE_LINES
from tests.support import append_parquet_file
from tillroll.operators.reports import REPORTS
from tillroll.plans.cleaning import store_clean_table
from tillroll.plans.publishing import publish_reports
from tillroll.plans.summaries import log_preview
from tillroll.queries.quality import table_overview


@pytest.fixture
def logged(caplog):
    """Provide a helper that returns the lines of the single log message with a given prefix."""
    caplog.set_level(logging.INFO, "tillroll")

    def get_message_lines(prefix: str) -> list[str]:
        [message] = (
            message for message in caplog.messages if message.startswith(prefix)
        )
        return message.splitlines()

    return get_message_lines


def test_table_overview_logs_five_rows(spark, tmp_path, logged):
    append_parquet_file(tmp_path / "invoice_lines.parquet", SAMPLE_LINES)
    table_overview(spark, str(tmp_path))
    assert len(logged("The raw table")) == 1 + 5


def test_log_preview_runs_no_job_when_info_is_disabled(spark, caplog):
    caplog.set_level(logging.WARNING, "tillroll")
    log_preview("Unread", spark.range(1).select(F.raise_error("it ran")), 1)
