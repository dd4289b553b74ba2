"""Full-table reads and writes against a relational database over JDBC."""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import ConfigurationError, DataQualityError, MissingInputError
from tillroll.session import is_local_mode

SETTINGS_PREFIX = "spark.tillroll.jdbc."

# Spark ships with Apache Derby, which can run as an embedded in-memory database.
_IN_MEMORY_JDBC_URL = "jdbc:derby:memory:tillroll;create=true"
_DEFAULT_PROPERTIES = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
_WRITE_ATTEMPTS = 3
# Avoid COUNT, which overflows at 32 bits in several databases.
_ROW_COUNT_EXPR = "SUM(CAST(1 AS DECIMAL(18, 0))) AS total_rows"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``properties`` holds credentials and any Spark JDBC options."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """The database at ``spark.tillroll.jdbc.url``; other such settings become properties.

        A local session that names none gets a database inside its own process.
        """
        properties = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        max_connections = int(properties.pop("maxConnections", cls.max_connections))
        if "url" in properties:
            return cls(properties.pop("url"), properties, max_connections)
        if not is_local_mode(spark):
            raise ConfigurationError(
                f"Set {SETTINGS_PREFIX}url to a database that all can reach."
            )
        return cls(_IN_MEMORY_JDBC_URL)

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Create or overwrite the table, including its schema, using parallel batch inserts.

        If an executor is lost just after committing, the task retry inserts duplicate rows. The
        row count is therefore validated and the write retried on a mismatch. ``df`` is evaluated
        more than once, so it should be backed by a stored table.
        """
        expected_count = df.count()
        writer = df.write.option("numPartitions", self.max_connections)
        for _ in range(_WRITE_ATTEMPTS):
            writer.jdbc(self.url, table, mode="overwrite", properties=self._options())
            [actual_count] = self._select(
                df.sparkSession, f"{_ROW_COUNT_EXPR} FROM {table}"
            ).first()
            if (actual_count or 0) == expected_count:
                return
        raise DataQualityError(
            f"Table {table} holds {actual_count} rows instead of {expected_count}"
        )

    def read_table(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read the full table using the schema declared in the database.

        ``split_by`` names a timestamp column used to range-partition the read across parallel
        connections.
        """
        try:
            unpartitioned_df = spark.read.jdbc(
                self.url, table, properties=self._options()
            )
        except (Py4JJavaError, PySparkException) as exc:
            raise MissingInputError(
                f"Table {table} is missing from the database, or cannot be opened"
            ) from exc
        if split_by is None:
            return unpartitioned_df
        predicates = self._time_ranges(spark, table, split_by)
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )

    def _time_ranges(
        self, spark: SparkSession, table: str, time_column: str
    ) -> list[str]:
        """Build range predicates for roughly equal partitions, including null timestamps."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        quoted_column = dialect.quoteIdentifier(time_column)
        daily_counts_df = self._select(
            spark,
            f"MIN({quoted_column}) AS first_time, {_ROW_COUNT_EXPR} FROM {table} "
            f"WHERE {quoted_column} IS NOT NULL GROUP BY CAST({quoted_column} AS DATE)",
        )
        day, row_count_col = F.col("first_time").cast("date"), F.col("total_rows").cast(
            "long"
        )
        daily_counts = sorted(daily_counts_df.select(day, row_count_col).collect())
        total_rows = sum(count for _, count in daily_counts)
        row_offsets = itertools.accumulate(
            (count for _, count in daily_counts), initial=0
        )
        partition_starts = {}
        for (day, _), offset in zip(daily_counts, row_offsets):
            partition_starts.setdefault(
                offset * self.max_connections // total_rows, day
            )

        bounds = [
            f"{{ts '{day} 00:00:00'}}"
            for partition_id, day in partition_starts.items()
            if partition_id > 0
        ]
        if not bounds:
            return ["1 = 1"]
        return [
            f"{quoted_column} < {bounds[0]} OR {quoted_column} IS NULL",
            *(
                f"{quoted_column} >= {low} AND {quoted_column} < {high}"
                for low, high in itertools.pairwise(bounds)
            ),
            f"{quoted_column} >= {bounds[-1]}",
        ]

    def _select(self, spark: SparkSession, clauses: str) -> DataFrame:
        """Push a SELECT query down to the database and return its result."""
        return spark.read.jdbc(
            self.url, f"(SELECT {clauses}) figures", properties=self._options()
        )

    def _options(self) -> dict[str, str]:
        return {**_DEFAULT_PROPERTIES, **self.properties}
