"""JDBC-backed tick table.

The database's JDBC driver JAR must be on Spark's classpath. Apache Derby ships with Spark and
runs embedded in the driver JVM, which is sufficient for local mode.

JDBC converts timestamps using the JVM's default time zone, so all Spark JVMs should run in UTC.
"""

import logging
import os
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.ticks import matches_products_and_dates
from tickloom.schemas import TICK_COLUMNS, TICK_FIELDS, TICK_KEY, TICKS_SCHEMA
from tickloom.session import is_local
from tickloom.sources.scratch import materialize, create_scratch_folder
from tickloom.sources.tick_table import filter_new_ticks

URL_SETTING = "spark.tickloom.jdbc.url"
CONNECTIONS_SETTING = "spark.tickloom.jdbc.connections"
DEFAULT_CONNECTIONS = 8
USER_ENV_VAR = "TICKLOOM_JDBC_USER"
PASSWORD_ENV_VAR = "TICKLOOM_JDBC_PASSWORD"

_MAX_WRITE_ATTEMPTS = 3
_JDBC_BATCH_SIZE = 10_000
_ROWS_PER_READ = 1_000_000
# Merge a batch's key ranges into progressively larger ID buckets, and finally across products,
# until the number of ranges is within the limit.
_KEY_BLOCK_BITS = (20, 30, 63)
_MAX_KEY_RANGES = 4_096
# Write each block of 4,096 consecutive IDs over one connection to reduce index page contention.
_WRITE_RUN_BITS = 12

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dialect:
    """SQL dialect for the tick table. `types` is looked up by column name, then by type tag."""

    types: Mapping[str, str]
    quote: str = '"'
    backslash_escapes: bool = False
    pads_text: bool = False

    def name(self, column: str) -> str:
        return f"{self.quote}{column}{self.quote}"

    def literal(self, text: str) -> str:
        escaped = text.replace("\\", "\\\\") if self.backslash_escapes else text
        return "'" + escaped.replace("'", "''") + "'"

    def create_table(self, table: str) -> str:
        """Build the CREATE TABLE statement for the tick table, including its primary key."""
        columns = [
            f"{self.name(name)} {self.types.get(name) or self.types[tag]}"
            + (" NOT NULL" if name in TICK_KEY else "")
            for name, tag in TICK_FIELDS.items()
        ]
        key = [self.name(name) for name in TICK_KEY]
        if self.pads_text:
            # PAD SPACE collations treat 'A' and 'A ' as equal, so include the length in the key.
            columns.append(f"id_length GENERATED ALWAYS AS (LENGTH({key[0]}))")
            key.append("id_length")
        return f"CREATE TABLE {table} ({', '.join(columns)}, PRIMARY KEY ({', '.join(key)}))"


DIALECTS: Mapping[str, Dialect] = {
    # Derby measures length in UTF-16 code units (up to two per code point), and Spark binds null
    # strings as CLOBs.
    "derby": Dialect(
        {
            "product_id": "VARCHAR(20)",
            "string": "CLOB",
            "long": "BIGINT",
            "double": "DOUBLE",
            "datetime": "TIMESTAMP",
        },
        pads_text=True,
    ),
    "mysql": Dialect(
        {
            "product_id": "VARCHAR(10) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin",
            "side": "VARCHAR(10) CHARACTER SET utf8mb4",
            "string": "TEXT",
            "long": "BIGINT",
            "double": "DOUBLE",
            "datetime": "DATETIME(6)",
        },
        quote="`",
        backslash_escapes=True,
    ),
    "postgresql": Dialect(
        {
            "product_id": "VARCHAR(10)",
            "side": "VARCHAR(10)",
            "string": "TEXT",
            "long": "BIGINT",
            "double": "DOUBLE PRECISION",
            "datetime": "TIMESTAMP(6)",
        }
    ),
}


@dataclass(frozen=True)
class JdbcTickTable:
    """A JDBC tick table. Writes use at most `connections` concurrent connections."""

    spark: SparkSession
    url: str
    table: str = "ticks"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    def __post_init__(self) -> None:
        time_zone = self.spark._jvm.java.util.TimeZone.getDefault()
        if time_zone.getRawOffset() or time_zone.observesDaylightTime():
            message = "the database will hold times in zone %s; run Spark with -Duser.timezone=UTC"
            _log.warning(message, time_zone.getID())

    @property
    def dialect(self) -> Dialect:
        vendor = self.url.split(":")[1]
        if vendor not in DIALECTS:
            raise ValueError(
                f"unknown database {vendor!r}; known are {', '.join(DIALECTS)}"
            )
        return DIALECTS[vendor]

    def exists(self) -> bool:
        with self._statement() as statement:
            try:
                statement.execute(f"SELECT 1 FROM {self.table} WHERE 1 = 0")
            except Py4JJavaError as error:
                # SQLSTATE class 42 is the standard error class for an unknown table or schema.
                if not (error.java_exception.getSQLState() or "").startswith("42"):
                    raise
                return False
        return True

    def open(self) -> Self:
        """Create the table if it does not exist."""
        if not self.exists():
            with self._statement() as statement:
                statement.execute(self.dialect.create_table(self.table))
        return self

    def drop(self) -> None:
        """Drop the table if it exists."""
        if self.exists():
            with self._statement() as statement:
                statement.execute(f"DROP TABLE {self.table}")

    def reset(self) -> Self:
        """Drop the table if it exists and recreate it empty."""
        self.drop()
        return self.open()

    def around(self, ticks: DataFrame) -> DataFrame:
        """Read existing keys in the ID ranges of `ticks`, covering all possible key conflicts."""
        min_max = F.min("trade_id").alias("low"), F.max("trade_id").alias("high")
        for bits in _KEY_BLOCK_BITS:
            buckets = ticks.groupBy("product_id", F.shiftright("trade_id", bits))
            if (
                len(bounds := buckets.agg(*min_max).take(_MAX_KEY_RANGES + 1))
                <= _MAX_KEY_RANGES
            ):
                predicates = [
                    self._key_range(row.product_id, row.low, row.high) for row in bounds
                ]
                break
        else:
            id_ranges = _split_range(*ticks.agg(*min_max).first(), self.connections)
            predicates = [self._id_range(low, high) for low, high in id_ranges]
        return self._scan(predicates).select(*TICK_KEY)

    def append(self, df: DataFrame, *, write_size: int | None = None) -> None:
        """Insert rows in JDBC batches of `write_size`. Keys must be new and unique.

        If a task is lost just after committing, Spark reruns it, causing a primary key violation.
        A failed write is therefore retried with only the rows that are still missing.
        """
        for attempt in range(1, _MAX_WRITE_ATTEMPTS + 1):
            try:
                pending_df = (
                    df if attempt == 1 else filter_new_ticks(df, self.around(df))
                )
                self._insert(pending_df, write_size)
                return
            except (Py4JJavaError, PySparkException):
                if attempt == _MAX_WRITE_ATTEMPTS:
                    raise
                _log.warning(
                    "write to %s failed; retrying with the missing rows", self.table
                )

    def read(
        self, columns: Sequence[str] = TICK_COLUMNS, product: str | None = None
    ) -> DataFrame:
        """Read `columns` in parallel by primary key range, optionally filtered to one product."""
        product_id, trade_id = map(self.dialect.name, TICK_KEY)
        where_clause = (
            ""
            if product is None
            else f"WHERE {product_id} = {self.dialect.literal(product)}"
        )
        bounds_df = self.query(
            f"SELECT {product_id}, MIN({trade_id}) AS low_id, MAX({trade_id}) AS high_id,"
            f" COUNT(*) AS tick_count FROM {self.table} {where_clause} GROUP BY {product_id}"
        )
        predicates = [
            self._key_range(name, start, end)
            for name, low, high, count in bounds_df.collect()
            for start, end in _split_range(low, high, -(-count // _ROWS_PER_READ))
        ]
        df = self._scan(predicates)
        if product is not None:
            # Compare as binary to prevent predicate pushdown. Unlike the database, Spark is
            # always sensitive to case and trailing spaces.
            df = df.filter(F.col("product_id").cast("binary") == product.encode())
        return df.select(*columns)

    def select(
        self,
        products: Collection[str] | None = None,
        dates: Collection[date] | None = None,
    ) -> DataFrame:
        """Read ticks filtered by product and UTC date. None disables the corresponding filter."""
        product_dfs = [
            self.read(product=product) for product in set(products or [None])
        ]
        return reduce(DataFrame.union, product_dfs).filter(
            matches_products_and_dates(products, dates)
        )

    def query(self, sql: str) -> DataFrame:
        """Push a SQL query down to the database and read the result over a single connection."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) result_rows", properties=self._properties
        )

    def _insert(self, df: DataFrame, write_size: int | None) -> None:
        properties = {
            **self._properties,
            "batchsize": str(write_size or _JDBC_BATCH_SIZE),
        }
        (
            df.to(TICKS_SCHEMA)
            .repartition(
                self.connections,
                "product_id",
                F.shiftright("trade_id", _WRITE_RUN_BITS),
            )
            .sortWithinPartitions(*TICK_KEY)
            .write.jdbc(self.url, self.table, "append", properties)
        )

    def _scan(self, predicates: list[str]) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url,
            self.table,
            predicates=predicates or ["1 = 0"],
            properties=self._properties,
        )
        # Widen any 32-bit columns, which an externally created table may have.
        return df.to(TICKS_SCHEMA).coalesce(self.connections)

    def _key_range(self, product: str, low: int, high: int) -> str:
        product_id = self.dialect.name("product_id")
        literal = self.dialect.literal(product)
        return f"{product_id} = {literal} AND {self._id_range(low, high)}"

    def _id_range(self, low: int, high: int) -> str:
        return f"{self.dialect.name('trade_id')} BETWEEN {low} AND {high}"

    @property
    def _properties(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {
            **{name: value for name, value in credentials.items() if value is not None},
            "preferTimestampNTZ": "true",
            "fetchsize": str(_JDBC_BATCH_SIZE),
        }

    @contextmanager
    def _statement(self) -> Iterator:
        """Yield a raw JDBC statement, as Spark's writer can't declare keys or drop tables."""
        connect = self.spark._jvm.java.sql.DriverManager.getConnection
        with closing(connect(self.url, self.user, self.password)) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement


def connect_tick_table(
    spark: SparkSession, url: str, table: str = "ticks", connections: int | None = None
) -> JdbcTickTable:
    """Return the tick table at `url`, using credentials from environment variables."""
    user = os.environ.get(USER_ENV_VAR)
    password = os.environ.get(PASSWORD_ENV_VAR)
    connections = connections or int(
        spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS))
    )
    return JdbcTickTable(spark, url, table, user, password, connections)


def embedded_derby_url(spark: SparkSession, folder: str) -> str:
    """Return the JDBC URL for an embedded Derby database stored in a local folder."""
    if not is_local(spark):
        raise ValueError(
            f"executors can't share an embedded database; set {URL_SETTING}"
        )
    path = folder.removeprefix("file:")
    # By default, Derby logs to the working directory and syncs its transaction log every 32 KB.
    defaults = {
        "stream.error.file": f"{path}/derby.log",
        "storage.logBufferSize": str(2**20),
    }
    for name, value in defaults.items():
        spark._jvm.System.getProperties().putIfAbsent(f"derby.{name}", value)
    return f"jdbc:derby:{path}/database;create=true"


def run_on_temp_table(
    spark: SparkSession, job: Callable[[JdbcTickTable], DataFrame]
) -> DataFrame:
    """Run `job` against a temporary table and return its result.

    If the session has a JDBC URL configured, the table is dropped once the result is materialized.
    Otherwise, the job uses an embedded Derby database that is deleted with the scratch folder.
    """
    if not (url := spark.conf.get(URL_SETTING, None)):
        return job(
            connect_tick_table(
                spark, embedded_derby_url(spark, create_scratch_folder(spark, "derby"))
            )
        )
    table = connect_tick_table(spark, url, f"ticks_{uuid.uuid4().hex}")
    try:
        return materialize(job(table), "jdbc-result")
    finally:
        table.drop()


def _split_range(low: int, high: int, max_splits: int) -> Iterator[tuple[int, int]]:
    """Split [low, high] into at most `max_splits` contiguous, inclusive ranges."""
    stride = -(-(high - low + 1) // max_splits)
    return (
        (start, min(start + stride - 1, high)) for start in range(low, high + 1, stride)
    )
