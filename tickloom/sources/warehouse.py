"""A collection of tables under a common root folder."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tickloom.schemas import TICK_KEY, TICKS_SCHEMA
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import PartitionSpec, Table
from tickloom.sources.tick_table import (
    PARTITION_BY_KEY,
    PARTITION_BY_PRODUCT_AND_DATE,
    TRADE_ID_BUCKET_EXPR,
    TickTable,
)


class Warehouse:
    """Provides access to the tables under `location`, resolved by path without a catalog."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Self:
        """Create a warehouse in the shared folder that exists for the application's lifetime."""
        return cls(spark, create_scratch_folder(spark, label))

    def path(self, name: str) -> str:
        """Return the path of a table, checkpoint, archive or other files in the warehouse."""
        return f"{self.location}/{name}"

    def ticks(self) -> TickTable:
        """Return the tick table that streams and loads write to."""
        return TickTable(
            self.spark,
            self.path("ticks"),
            TICKS_SCHEMA,
            TICK_KEY,
            PARTITION_BY_KEY,
            TRADE_ID_BUCKET_EXPR,
        )

    def archived_ticks(self) -> TickTable:
        """Return the archive table, partitioned by product and date, for backfills or ingestion."""
        location = self.path("archived_ticks")
        return TickTable(
            self.spark,
            location,
            TICKS_SCHEMA,
            TICK_KEY,
            PARTITION_BY_PRODUCT_AND_DATE,
            TRADE_ID_BUCKET_EXPR,
        )

    def table(
        self,
        name: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        layout: PartitionSpec | None = None,
        bucket_expr: str | None = None,
    ) -> Table:
        """Return the table with the given name. `schema` may be a DDL string."""
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return Table(
            self.spark, self.path(name), table_schema, key, layout or {}, bucket_expr
        )
