"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import itertools
import logging
import math
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.functions.dates import is_in_dates
from saldo.operators.schema import conform_to_schema, empty_table
from saldo.session import runs_in_one_process
from saldo.sources.scratch import create_local_scratch_path
from saldo.tables import BIGINT, Table

# Session settings with this prefix are passed as JDBC options (``url``, ``user``, ``password``, etc.),
# except for ``connections``, ``schema.LAYER`` and ``table.NAME``, which configure ``Database`` itself.
SETTINGS_PREFIX = "spark.saldo.jdbc."

_BATCH_ROWS = 10_000
_LOAD_ATTEMPTS = 3

# Loads run in batches of whole days. These set the target rows per connection and the maximum days per batch.
_ROWS_PER_TRANSACTION = 2_000_000
_DAYS_PER_STATEMENT = 500

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A database defined by a JDBC ``url`` and ``options``.

    Each read or write uses at most ``connections`` concurrent connections. ``schemas`` maps layers to
    database schemas, and ``tables`` maps logical table names to physical ones.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    schemas: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, spark: SparkSession, or_embedded: bool = False) -> Database:
        """The database that the session's ``spark.saldo.jdbc.*`` settings name.

        With ``or_embedded``, a session without them that runs in one process gets a new Derby database,
        which lasts until the application ends. The executors of a cluster could not reach one.
        """
        options = _pop_prefixed_settings(dict(spark.conf.getAll), SETTINGS_PREFIX)
        init_args = (
            int(options.pop("connections", cls.connections)),
            _pop_prefixed_settings(options, "schema."),
            _pop_prefixed_settings(options, "table."),
        )
        if "url" in options:
            return cls(spark, options.pop("url"), options, *init_args)
        if not (or_embedded and runs_in_one_process(spark)):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        derby_dir = create_local_scratch_path(spark, "derby")
        return cls(
            spark, f"jdbc:derby:{derby_dir}/ledger;create=true", options, *init_args
        )

    def name_of(self, table: Table, name: str | None = None) -> str:
        """Return the table's SQL identifier. An explicit ``name``, optionally qualified, overrides the mappings."""
        name_parts = (
            self.schemas.get(table.layer),
            self.tables.get(table.name, table.name),
        )
        name = name or ".".join(filter(None, name_parts))
        if not re.fullmatch(r'(\w+|"[^"]+")(\.(\w+|"[^"]+"))*', name):
            raise ValueError(f"{name!r} is not the name of a table")
        return name

    def read(
        self,
        table: Table,
        days: Collection[date] | None = None,
        name: str | None = None,
    ) -> DataFrame:
        """Read a table in parallel, optionally filtered to ``days``, and cast it to the declared schema."""
        name = self.name_of(table, name)
        if table.partition:
            predicates = _build_balanced_predicates(
                table, self._counts(table, name, days), self.connections
            )
        else:
            predicates = _split_predicate_by_ids(table, "1 = 1", self.connections)
        df = self.spark.read.jdbc(
            self.url,
            name,
            predicates=list(predicates) or ["1 = 0"],
            properties=self._reading(),
        )
        return conform_to_schema(df.coalesce(self.connections), table)

    def query(self, sql: str) -> DataFrame:
        """Run a query in the database and read the result over a single connection."""
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=sql, **self._reading())
            .load()
        )

    def daily_totals(
        self, table: Table, aggregates: Mapping[str, str], name: str | None = None
    ) -> DataFrame:
        """Compute SQL ``aggregates`` per day, pushed down to the database to avoid transferring detail rows."""
        agg_sql = ", ".join(
            f"{expr} AS total_{i}" for i, expr in enumerate(aggregates.values())
        )
        sql = f"SELECT {table.partition}, {agg_sql} FROM {self.name_of(table, name)} GROUP BY {table.partition}"
        return self.query(sql).toDF(table.partition, *aggregates)

    def create(self, table: Table, name: str | None = None) -> None:
        """Create an empty table if it does not exist."""
        self.append(table, empty_table(self.spark, table), name)

    def append(self, table: Table, rows: DataFrame, name: str | None = None) -> None:
        """Append rows, matching columns by name. A task retried after committing writes duplicates."""
        self._write(table, rows, self.name_of(table, name), "append")

    def replace(self, table: Table, rows: DataFrame, name: str | None = None) -> int:
        """Truncate and reload a table with ``rows``, preserving its definition or creating it if missing."""
        name = self.name_of(table, name)
        expected_counts = _count_rows_by_day(table, rows)
        self._write(table, empty_table(self.spark, table), name, "overwrite")
        return self._load(table, rows, name, expected_counts)

    def replace_days(
        self,
        table: Table,
        rows: DataFrame,
        days: Collection[date],
        name: str | None = None,
    ) -> int:
        """Delete and reload only ``days`` from ``rows``. A day with no input rows ends up empty."""
        name = self.name_of(table, name)
        rows = rows.where(is_in_dates(table.partition, days))
        expected_counts = _count_rows_by_day(table, rows)
        self.create(table, name)
        self._delete(table, name, days)
        return self._load(table, rows, name, expected_counts)

    def _load(
        self,
        table: Table,
        rows: DataFrame,
        name: str,
        expected_counts: Mapping[date | None, int],
    ) -> int:
        """Load days that are currently empty in the database and verify their row counts.

        Tasks commit independently, so executor loss can duplicate rows but never drop them. A row count is
        therefore enough to validate each day, and only days with a mismatch are reloaded.
        """
        for days in _batch_days(
            expected_counts, self.connections * _ROWS_PER_TRANSACTION
        ):
            for _ in range(_LOAD_ATTEMPTS):
                self._write(table, _filter_by_days(table, rows, days), name, "append")
                actual_counts = self._counts(table, name, days)
                if not (
                    days := [
                        day
                        for day in days
                        if actual_counts.get(day) != expected_counts[day]
                    ]
                ):
                    break
                log.warning(
                    "%s days of %s have the wrong number of rows", len(days), name
                )
                self._delete(table, name, days)
            else:
                raise RuntimeError(
                    f"{name} does not hold the expected rows after {_LOAD_ATTEMPTS} loads"
                )
        return sum(expected_counts.values())

    def _counts(
        self, table: Table, name: str, days: Collection[date | None] | None
    ) -> dict[date | None, int]:
        """Count stored rows per day, optionally limited to ``days``. Rows without a date are keyed by None."""
        if not table.partition:
            return {
                None: self.query(f"SELECT COUNT(*) AS stored_rows FROM {name}").first()[
                    0
                ]
            }
        date_col = table.partition
        predicate = "1 = 1" if days is None else _build_date_predicate(table, days)
        counts_df = self.query(
            f"SELECT {date_col}, COUNT(*) AS stored_rows FROM {name} WHERE {predicate} GROUP BY {date_col}"
        )
        return {day: int(count) for day, count in counts_df.collect()}

    def _delete(self, table: Table, name: str, days: Collection[date | None]) -> None:
        """Delete the rows for ``days`` via Spark's JDBC connection factory, since DataFrames cannot delete rows."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(
            {"url": self.url, "dbtable": name, **self.options}
        )
        jdbc_options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(scala_options)
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(self.url)
        connection = dialect.createConnectionFactory(jdbc_options).apply(-1)
        try:
            for batch in itertools.batched(days, _DAYS_PER_STATEMENT):
                connection.createStatement().executeUpdate(
                    f"DELETE FROM {name} WHERE {_build_date_predicate(table, batch)}"
                )
        finally:
            connection.close()

    def _reading(self) -> dict[str, str]:
        return {"fetchsize": str(_BATCH_ROWS), **self.options}

    def _write(self, table: Table, rows: DataFrame, name: str, mode: str) -> None:
        rows = conform_to_schema(rows, table)
        if self.url.startswith(("jdbc:derby:", "jdbc:db2:", "jdbc:h2:")):
            # Spark quotes column names when creating a table, but these databases uppercase unquoted identifiers.
            rows = rows.toDF(*map(str.upper, rows.columns))
        options = {
            "url": self.url,
            "dbtable": name,
            "batchsize": _BATCH_ROWS,
            "truncate": True,
            **self.options,
        }
        rows.repartition(self.connections).write.format("jdbc").options(**options).mode(
            mode
        ).save()


def exact_sum_sql(amount: str) -> str:
    """Build a SQL sum of ``amount``, cast to a wider decimal because some databases sum in the column's own type."""
    return f"SUM(CAST({amount} AS DECIMAL(31, 8)))"


def _pop_prefixed_settings(settings: dict[str, str], prefix: str) -> dict[str, str]:
    """Remove the settings that start with ``prefix`` and return them with the prefix stripped."""
    return {
        key.removeprefix(prefix): settings.pop(key)
        for key in list(settings)
        if key.startswith(prefix)
    }


def _count_rows_by_day(table: Table, rows: DataFrame) -> dict[date | None, int]:
    return (
        dict(rows.groupBy(table.partition).count().collect())
        if table.partition
        else {None: rows.count()}
    )


def _filter_by_days(
    table: Table, rows: DataFrame, days: Sequence[date | None]
) -> DataFrame:
    if not table.partition:
        return rows
    date_filter = is_in_dates(table.partition, list(filter(None, days)))
    return rows.where(
        date_filter | rows[table.partition].isNull() if None in days else date_filter
    )


def _build_date_predicate(table: Table, days: Collection[date | None]) -> str:
    """Build a SQL predicate matching ``days``, using JDBC date escape syntax for portability across drivers."""
    if not table.partition:
        return "1 = 1"
    date_literals = ", ".join(f"{{d '{day.isoformat()}'}}" for day in days if day)
    predicate = f"{table.partition} IN ({date_literals})" if date_literals else "1 = 0"
    return f"({predicate} OR {table.partition} IS NULL)" if None in days else predicate


def _batch_days(
    counts: Mapping[date | None, int], size: float
) -> Iterator[list[date | None]]:
    """Yield sorted days in batches, ending each once it reaches ``size`` rows or ``_DAYS_PER_STATEMENT`` days."""
    batch, row_count = [], 0
    for day in sorted(counts, key=lambda day: day or date.min):
        batch = [*batch, day]
        row_count = row_count + counts[day]
        if row_count >= size or len(batch) == _DAYS_PER_STATEMENT:
            yield batch
            batch, row_count = [], 0
    if batch:
        yield batch


def _build_balanced_predicates(
    table: Table, counts: Mapping[date | None, int], connections: int
) -> Iterator[str]:
    """Yield predicates for read partitions of similar size, combining small days and splitting large ones."""
    target_size = sum(counts.values()) / connections
    for days in _batch_days(
        {day: count for day, count in counts.items() if count <= target_size},
        target_size,
    ):
        yield _build_date_predicate(table, days)
    for day, count in counts.items():
        if count > target_size:
            yield from _split_predicate_by_ids(
                table,
                _build_date_predicate(table, [day]),
                math.ceil(count / target_size),
            )


def _split_predicate_by_ids(
    table: Table, predicate: str, num_buckets: int
) -> list[str]:
    """Split a predicate into buckets by the sum of all ID columns, so a hot account's postings are spread too."""
    id_cols = [
        column.name
        for column in table.fields
        if column.type == BIGINT and column.required
    ]
    if not id_cols:
        return [predicate]
    id_sum_sql = " + ".join(
        f"MOD(COALESCE({name}, 0), {num_buckets})" for name in id_cols
    )
    return [
        f"{predicate} AND MOD(ABS({id_sum_sql}), {num_buckets}) = {bucket}"
        for bucket in range(num_buckets)
    ]
