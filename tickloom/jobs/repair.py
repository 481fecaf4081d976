"""Fill trade ID gaps in a tick table from an archive of raw frames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.quality import missing_trade_ids
from tickloom.feed.constraints import deduplicate_keep_first
from tickloom.jobs.backfill import validate_archive
from tickloom.operators.lookup import join_lookup
from tickloom.schemas import MATCH_KEY
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import Table
from tickloom.sources.tick_table import filter_new_ticks
from tickloom.sources.warehouse import Warehouse


def fill_gaps(warehouse: Warehouse, archive_path: str) -> None:
    """Append archived trades missing between each product's minimum and maximum stored trade ID.

    Existing rows are never modified. Recovered keys are logged before their trades are appended,
    so an interrupted or repeated run neither loses nor duplicates data.
    """
    table = warehouse.ticks()
    archived = validate_archive(warehouse, archive_path)
    range_aggs = F.min("trade_id").alias("lowest"), F.max("trade_id").alias("highest")
    id_ranges = table.read().groupBy("product_id").agg(*range_aggs)
    candidates = join_lookup(archived, id_ranges, ["product_id"]).filter(
        "lowest < trade_id AND trade_id < highest"
    )
    recovered = materialize(
        filter_new_ticks(deduplicate_keep_first(candidates), table.around(candidates)),
        "recovered",
    )
    if not recovered.isEmpty():
        _recovered_keys_table(warehouse).append_missing(recovered)
        table.append(recovered)


def gap_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per 'filled' trade and one per range of IDs that is still 'missing'."""
    table = warehouse.ticks()
    recovered_keys = _recovered_keys_table(warehouse).read()
    filled = table.around(recovered_keys).join(
        recovered_keys, list(MATCH_KEY), "left_semi"
    )
    missing = missing_trade_ids(table.read()).selectExpr(
        "product_id",
        "gap_start",
        "gap_end",
        "missing_count",
        "'missing'",
        "NULL",
        "NULL",
    )
    filled_exprs = (
        "trade_id AS first_id",
        "trade_id AS last_id",
        "1L AS id_count",
        "'filled' AS status",
    )
    return filled.selectExpr("product_id", *filled_exprs, "time", "price").union(
        missing
    )


def _recovered_keys_table(warehouse: Warehouse) -> Table:
    return warehouse.table("recovered_keys", "product_id string, trade_id bigint")
