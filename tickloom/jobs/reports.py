"""Report jobs that write their tables to a new output directory."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics import alignment, correlation, prices, quality
from tickloom.feed import decode, health
from tickloom.operators.panel import Block, Panel
from tickloom.schemas import LEAD_PRODUCT, TICK_KEY, schema_of
from tickloom.sources.scratch import materialize, save
from tickloom.sources.tables import Batch
from tickloom.sources.tick_table import filter_new_ticks
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.ingest import Ingest, reject_log

MAX_REPORT_PRODUCTS = 2_000


def write_price_report(
    ticks: DataFrame, output_path: str, lead_product: str = LEAD_PRODUCT
) -> DataFrame:
    """Write all price report tables and return the heatmap read back from storage.

    The source is read once, so a database is queried once and all tables share one snapshot.
    """
    ticks = materialize(ticks.select(*TICK_KEY, "time", "price"), "report-ticks")
    baselines = materialize(prices.baselines(ticks), "baselines")
    if baselines.count() > MAX_REPORT_PRODUCTS:
        raise ValueError(f"the wide tables take at most {MAX_REPORT_PRODUCTS} products")
    save(prices.product_chart(ticks, lead_product), f"{output_path}/lead_chart")
    save(prices.rebased_chart(ticks, baselines), f"{output_path}/rebased_chart")
    save(prices.build_previews(ticks, firsts=baselines), f"{output_path}/previews")

    panel = alignment.align(ticks)
    panel = replace(panel, points=materialize(panel.points, "price-points"))
    products = sorted(
        name for (name,) in panel.points.select("product_id").distinct().collect()
    )
    save(
        prices.wide_prices(panel.points, products, averaged=True),
        f"{output_path}/wide_prices",
    )
    save(_pivot_panel(panel, products), f"{output_path}/aligned_panel")

    correlations = correlation.level_correlations(panel)
    matrix = save(
        correlation.to_symmetric_matrix(correlations),
        f"{output_path}/correlation_matrix",
    )
    return save(
        correlation.build_heatmap(matrix.filter("product_a >= product_b")),
        f"{output_path}/heatmap",
    )


def correlate_feed(
    frames: DataFrame, warehouse: Warehouse, output_path: str
) -> DataFrame:
    """Ingest frames as one batch, then write correlations for the entire tick table."""
    table = warehouse.ticks()
    validated = materialize(decode.validate_and_prune_frames(frames), "screened")
    Ingest(table, reject_log(warehouse)).store_saved(validated, Batch(output_path))
    correlations = correlation.level_correlations(alignment.align(table.read()))
    return save(correlation.filter_below_diagonal(correlations), output_path)


def write_rejects(
    frames: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Write rejected frames. With `strict`, raise after writing if there are any."""
    rejects = save(
        decode.select_rejected_frames(decode.validate_frames(frames)), output_path
    )
    if strict:
        decode.require_no_rejects(rejects)
    return rejects


def split_price_outliers(
    ticks: DataFrame, output_path: str, tolerance: float = 0.02
) -> DataFrame:
    """Write price outliers and the remaining full tick rows; return the saved outliers."""
    outliers = save(
        quality.find_price_outliers(ticks, tolerance), f"{output_path}/suspect"
    )
    save(filter_new_ticks(ticks, outliers), f"{output_path}/clean")
    return outliers


def reconcile_feed(frames: DataFrame, ticks: DataFrame, output_path: str) -> DataFrame:
    """Write the keys of mismatched and feed-only trades; return counts by product and status."""
    needs_repair = F.col("status").isin("differs", "feed_only")
    # Keep one row per key to repair and aggregate the rest, so the large join runs only once.
    status_counts = materialize(
        health.compare_with_store(frames, ticks)
        .groupBy(
            "product_id", "status", F.when(needs_repair, F.col("trade_id")).alias("key")
        )
        .agg(
            F.count("*").alias("key_count"),
            F.min("trade_id").alias("min_trade_id"),
            F.max("trade_id").alias("max_trade_id"),
        ),
        "reconciliation",
    )
    save(
        status_counts.filter(needs_repair).selectExpr(
            "product_id", "key AS trade_id", "status"
        ),
        output_path,
    )
    return status_counts.groupBy("product_id", "status").agg(
        F.sum("key_count").alias("key_count"),
        F.min("min_trade_id").alias("min_trade_id"),
        F.max("max_trade_id").alias("max_trade_id"),
    )


def _pivot_panel(panel: Panel, products: Sequence[str]) -> DataFrame:
    column_names = ["time", *prices.column_names(products).values()]

    def to_record_batches(block: Block) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([block.times, *block.prices], column_names)

    type_tags = {
        name: "datetime" if name == "time" else "double" for name in column_names
    }
    return panel.reduce(to_record_batches, schema_of(type_tags))
