"""Live views backed by streaming aggregations, whose updated groups are upserted into a table.

They use no watermark, because late ticks must always be counted. State still stays small: it
grows with the number of products, not with time or the number of ticks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.dedupe import first_per_key
from tickloom.sources.tables import Batch, Table
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.views import LiveView


class TickerBoard(LiveView):
    """Each product's latest trade and quote. The streaming state is one row per product."""

    state_partitions = 4

    def __init__(self, warehouse: Warehouse) -> None:
        self.board = warehouse.table(
            "ticker_board",
            "product_id string, trade_id bigint, time timestamp_ntz, price double,"
            " best_bid double, best_ask double, growth_24h double, tick_count bigint",
            key=["product_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        with_growth = stream.withColumn("growth_24h", F.try_divide("price", "open_24h"))
        value_columns = (
            "trade_id",
            "time",
            "price",
            "best_bid",
            "best_ask",
            "growth_24h",
        )
        return with_growth.groupBy("product_id").agg(
            *(F.max_by(name, "trade_id").alias(name) for name in value_columns),
            F.count("*").alias("tick_count"),
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        _upsert_latest_state(self.board, batch_df)

    def read(self) -> DataFrame:
        return self.board.read()


def _upsert_latest_state(table: Table, aggregates: DataFrame) -> None:
    """Upsert aggregates, keeping the row with the highest tick_count for each key.

    Unlike `Table.upsert` this reads the batch once; a second read would update the state again.
    """

    def merge_latest(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return first_per_key(
            existing.unionByName(changes), table.key, [F.desc("tick_count")]
        )

    table.merge(aggregates, merge_latest)
