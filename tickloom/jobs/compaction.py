"""Compact the small files produced by frequent appends into fewer, larger files."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources import files
from tickloom.sources.tables import Table, get_segment_folder

TARGET_FILE_BYTES = 128 * 2**20


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    recent_versions: int | None = None,
) -> None:
    """Compact each partition's small files if doing so at least halves their count.

    New files are committed only after verifying that they contain the same rows, so an
    interruption at any point leaves the table complete. Large files are never read. With
    `recent_versions`, only partitions written in that many latest versions are considered.
    """
    base_version = table.version()
    old_segments = []
    new_segments = []
    partitions = (
        None
        if recent_versions is None
        else base_version.recent_partitions(recent_versions)
    )
    sort_columns = table.key or table.schema.names
    for num_files, segments in _plan_compaction(
        table, base_version.segments_of(partitions), target_bytes
    ).items():
        compacted = (
            table.placed(table.scan(segments))
            .repartition(*table.layout, F.pmod(F.hash(*sort_columns), F.lit(num_files)))
            .sortWithinPartitions(*table.layout, *sort_columns)
        )
        old_segments += segments
        new_segments += table.write(base_version, compacted)
    if old_segments:
        require_same_rows(table.scan(old_segments), table.scan(new_segments))
        table.commit(base_version, new_segments, old_segments)


def require_same_rows(before: DataFrame, after: DataFrame) -> None:
    """Raise RuntimeError unless the row counts and two order-independent checksums match."""
    old_hashes, new_hashes = (
        df.selectExpr(f"{sign} AS sign", "xxhash64(*) AS digest")
        for sign, df in ((-1, before), (1, after))
    )
    # The sum detects changes to an even number of duplicate rows, which cancel out under XOR.
    checks = ("sum(sign)", "bit_xor(digest)", "sum(sign * shiftright(digest, 40))")
    deltas = old_hashes.union(new_hashes).selectExpr(*checks).first()
    if any(deltas):
        raise RuntimeError(
            f"the rewritten rows differ; their number changed by {deltas[0]}"
        )


def _plan_compaction(
    table: Table, segments: Sequence[str], target_bytes: int
) -> dict[int, list[str]]:
    """Group the segments to compact by their partition's target file count.

    File counts are powers of two, so a few jobs cover partitions of every size.
    """
    small_segments_by_partition = defaultdict(list)
    for segment in segments:
        file_count, size_bytes = files.get_disk_usage(
            table.spark, table.folder(segment)
        )
        if size_bytes < file_count * target_bytes / 4:
            small_segments_by_partition[
                get_segment_folder(segment).partition("/")[2]
            ].append((segment, file_count, size_bytes))
    plan = defaultdict(list)
    for segment_stats in small_segments_by_partition.values():
        segment_names, file_counts, sizes = zip(*segment_stats)
        num_files = 2 ** (sum(sizes) // target_bytes).bit_length()
        if sum(file_counts) >= 2 * num_files:
            plan[num_files] += segment_names
    return plan
