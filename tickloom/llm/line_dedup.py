"""Line-level deduplication to remove boilerplate such as menus, footers and licence notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.rows import (
    ROW_KEY_COL,
    join_results,
    hash128,
    lower_ascii,
    row_key,
    text_or_empty,
    unique_column_name,
)
from tickloom.llm.skew import with_key_totals
from tickloom.sources.scratch import materialize

WHITESPACE = " \t\n\v\f\r"


def drop_duplicate_lines(
    docs: DataFrame,
    min_docs: int = 2,
    min_chars: int = 10,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents, and add n_lines (original count) and n_dropped.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A normalised line with
    at least `min_chars` code points that appears in at least `min_docs` documents is removed from
    all but the document with the smallest id. Only line hashes are shuffled for counting, and
    each text is shuffled at most once.

    A null or empty text counts as one empty line and is returned as an empty string. Rows with
    the same id count as one document but remain separate rows. The same applies to null ids,
    which sort last. Texts are never truncated, other columns pass through, and empty input
    produces empty output.
    """
    join_key = row_key(id_col, text_col)
    lines = F.split(text_or_empty(text_col), "\n")
    normalised = F.transform(
        lines, lambda line: F.btrim(lower_ascii(line), F.lit(WHITESPACE))
    )
    line_hashes = (
        docs.select(join_key.alias(ROW_KEY_COL), normalised.alias("lines"))
        .select(ROW_KEY_COL, F.posexplode_outer("lines").alias("position", "line"))
        .filter(F.length("line") >= min_chars)
        .select(ROW_KEY_COL, "position", hash128(F.col("line")).alias("hash"))
        .select(ROW_KEY_COL, "position", "hash.*")
    )
    doc_id = f"{ROW_KEY_COL}.id"
    line_stats = with_key_totals(
        materialize(line_hashes, "lines"),
        ["high", "low"],
        spread_by=doc_id,
        # A document's lines share a salt, so the per-salt distinct counts can be summed.
        holders=(F.count_distinct(F.struct(doc_id)), F.sum),
        owner=(F.min(doc_id), F.min),
    )
    dropped_col = unique_column_name(docs, "_dropped")
    lines_col = unique_column_name(docs, "_lines")
    duplicate_positions = (
        line_stats.filter(
            (F.col("holders") >= min_docs) & ~F.col(doc_id).eqNullSafe(F.col("owner"))
        )
        .groupBy(ROW_KEY_COL)
        .agg(F.collect_set("position").alias(dropped_col))
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    deduped = F.array_join(
        F.transform(keep_positions, lambda pos: F.get(lines_col, pos)), "\n"
    )
    return (
        join_results(docs, join_key, duplicate_positions)
        .withColumn(lines_col, lines)
        .withColumns(
            {
                text_col: F.when(
                    F.isnull(dropped_col), text_or_empty(text_col)
                ).otherwise(deduped),
                "n_lines": F.size(lines_col).cast("long"),
                "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast(
                    "long"
                ),
            }
        )
        .drop(dropped_col, lines_col)
    )
