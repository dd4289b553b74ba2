"""Tests for catalog tables, the embedded database and scratch space."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.samples import SAMPLE_LINES, EDGE_CASE_DELIVERIES, EDGE_CASE_LINES
from tests.support import assert_same_rows, create_df, line, collect_rows
from tillroll import scratch
from tillroll.errors import ConfigurationError, MissingInputError
from tillroll.operators.cleaning import clean_lines
from tillroll.plans.tables import CLEAN
from tillroll.schemas import DELIVERED_LINES_SCHEMA, LINE_COLUMNS
from tillroll.session import apply_planning_defaults
from tillroll.sources.database import Database

JANUARY, FEBRUARY, MARCH = (
    line(time=f"2024-{month:02d}-10 10:00") for month in (1, 2, 3)
)


def test_replace_table_overwrites_table_and_round_trips_values(spark):
    database = Database.from_session(spark)
    database.replace_table(
        "replaced", create_df(spark, EDGE_CASE_DELIVERIES, DELIVERED_LINES_SCHEMA)
    )
    database.replace_table("replaced", create_df(spark, EDGE_CASE_LINES))
    for partition_column in (None, "invoice_date"):
        stored_df = database.read_table(spark, "replaced", partition_column)
        assert stored_df.dtypes == create_df(spark, []).dtypes
        assert_same_rows(stored_df, EDGE_CASE_LINES)


def test_read_table_balances_partitions_despite_outlier_date(spark):
    times = [
        datetime(2024, 1, 1) + timedelta(hours=hours) for hours in range(0, 4800, 6)
    ]
    lines = [line(time=time) for time in [*times, datetime(1970, 1, 1), None]]
    database = Database.from_session(spark)
    database.replace_table("spread_out", create_df(spark, lines))

    by_partition = database.read_table(spark, "spread_out", "invoice_date").groupBy(
        F.spark_partition_id()
    )
    partition_sizes = [size for _, size in collect_rows(by_partition.count())]
    assert sum(partition_sizes) == len(lines)
    assert max(partition_sizes) < 1.2 * len(lines) / database.max_connections


def test_replace_table_leaves_no_duplicates_from_task_retry(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database = Database.from_session(spark)
    database.replace_table("doubled", create_df(spark, SAMPLE_LINES))
    assert_same_rows(database.read_table(spark, "doubled"), SAMPLE_LINES)


def test_missing_table_error_includes_table_name(spark):
    with pytest.raises(MissingInputError, match="nowhere"):
        Database.from_session(spark).read_table(spark, "nowhere")


def test_database_reads_session_config_and_omits_password_from_repr(spark, settings):
    # Dummy credentials for this test only.
    options = {
        "url": "jdbc:derby:memory:other",
        "password": "not-a-secret",
        "maxConnections": "3",
    }
    settings({f"spark.tillroll.jdbc.{name}": value for name, value in options.items()})
    database = Database.from_session(spark)
    assert database == Database(options["url"], {"password": options["password"]}, 3)
    assert options["password"] not in repr(database)


def test_scratch_path_requires_shared_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.tillroll.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigurationError):
        scratch.generate_scratch_path(spark, "probe")


def test_planning_defaults_do_not_override_explicit_session_config(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.openCostInBytes", "9m")
    apply_planning_defaults(new_session)
    assert new_session.conf.get("spark.sql.files.openCostInBytes") == "9m"
    assert new_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
