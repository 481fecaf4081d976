"""Order-preserving packing of documents into training sequences using dynamic programming.

The token stream may be cut at document or sentence boundaries. Cuts are chosen to minimise
padding plus penalties for splitting documents. The corpus is first range-partitioned into shards,
which tasks pack independently. This costs at most one partially filled sequence per shard and
shuffles each text once. Duplicate rows that would overflow a shard are collapsed into one row,
then expanded again across multiple tasks.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.bpe import BpeVocabulary
from tickloom.llm.rows import ROW_KEY_COL, row_key, text_or_empty
from tickloom.llm.workers import broadcast_model
from tickloom.operators.lookup import broadcast_if_bounded
from tickloom.operators.slices import SLICE_COL, Slices
from tickloom.sources.scratch import materialize

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,"
    " offset long"
)

_SORT_COLUMNS = ("id", "version", "first_copy")
_RUN_BYTES = 2**23
_ROW_BYTES = 16
_SEQUENCES_PER_SHARD = 2**32
_MAX_SHARDS = 2**17
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class CutPenalties:
    """The cost of each type of cut, in padding tokens. Cuts at document boundaries are free.

    A sentence longer than `long_sentence` tokens may also be cut at that interval.
    """

    between_sentences: int = 32
    inside_sentence: int = 128
    long_sentence: int = 128


DEFAULT_PENALTIES = CutPenalties()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 4096,
    end_id: int = 2,
    penalties: CutPenalties = DEFAULT_PENALTIES,
    shard_bytes: int = 2**22,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents in id order into sequences of at most `window` tokens.

    Each document is tokenised and terminated with `end_id`. Returns one row per document piece,
    with doc_id, start (token offset in the document), length, ids (little-endian uint32),
    doc_tokens, sequence_id and offset. Sequence ids are increasing but not consecutive. The result
    depends only on the rows and parameters, not on partitioning or cluster size.

    A null or empty text produces only `end_id`, and a long text spans multiple sequences. Null ids
    sort first, ties are broken by text hash, and duplicate rows are all packed. Other columns are
    ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("the window must be positive")
    vocabulary = BpeVocabulary(tokenizer_path)
    packer_bc = broadcast_model(
        docs.sparkSession, _Packer(vocabulary, window, end_id, penalties, _RUN_BYTES)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [cell.as_py() for cell in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for shard_id, shard_rows in groupby(rows, itemgetter(0)):
            expanded = (
                (doc, text)
                for _, doc, text, copies in shard_rows
                for _ in range(copies)
            )
            yield from packer_bc.value.pack(shard_id, expanded)

    keyed = docs.select(
        row_key(id_col, text_col).alias(ROW_KEY_COL),
        text_or_empty(text_col).alias("text"),
    )
    texts = keyed.select(f"{ROW_KEY_COL}.*", F.col("text").cast("binary"))
    groups, shard_bytes = _group_duplicates(texts, shard_bytes)
    shards = _plan_shards(groups, shard_bytes)
    return (
        shards.shuffle(shards.assign(_collapse_duplicates(texts, groups)))
        .sortWithinPartitions(*_SORT_COLUMNS)
        .select(SLICE_COL, F.col("id").cast("long"), "text", "copies")
        .mapInArrow(pack_partition, PIECES_SCHEMA)
        .withColumnRenamed("doc_id", id_col)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its sequence_id, length, piece offsets and token ids.

    Token ids are padded to `window`, unless the sequence length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    length = F.col("length")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    size = F.when(F.bit_count(length) == 1, length).otherwise(window).cast("int")
    padded = F.call_function(
        "rpad", token_ids, 4 * size, F.lit(pad_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum(length).alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            length,
            F.col("pieces.offset").alias("offsets"),
            padded.alias("ids"),
        )
    )


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost cuts from ascending `positions`, at most `window` apart.

    The first and last positions are always included. The recurrence is
    cost[j] = penalties[j] + min(cost[i] + window - (positions[j] - positions[i])) over all i within
    one window. A monotonic queue tracks the sliding minimum of the term that depends on i, so the
    algorithm runs in linear time. Ties go to the later cut.
    """
    previous = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for index in range(1, len(positions)):
        while positions[index] - positions[queue[0][1]] > window:
            queue.popleft()
        window_min, previous[index] = queue[0]
        cost_plus_position = window_min + window + penalties[index]
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(previous[path[-1]])
    return [positions[index] for index in reversed(path)]


def _group_duplicates(texts: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Group each row's copies to fit in a shard. Return the groups and the effective shard size."""
    sized = texts.select(
        "id", "version", (F.length("text") + 1).cast("long").alias("size")
    )
    row_counts = materialize(sized.groupBy(*sized.columns).count(), "sizes")
    total_bytes = row_counts.agg(F.sum(F.col("size") * F.col("count"))).first()[0] or 0
    shard_bytes = max(shard_bytes, total_bytes // _MAX_SHARDS)
    max_copies = f"greatest(1, {shard_bytes} div size)"
    groups = (
        row_counts.selectExpr(
            "*", f"explode(sequence(0, count - 1, {max_copies})) AS first_copy"
        )
        .selectExpr("*", f"least({max_copies}, count - first_copy) AS copies")
        .selectExpr(
            *_SORT_COLUMNS,
            "copies",
            "size * copies AS size",
            "copies < count AS is_divided",
        )
    )
    return groups, shard_bytes


def _collapse_duplicates(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Add first_copy and copies. Duplicates that span groups collapse to one row per group."""
    keys = ["id", "version"]
    all_rows = texts.selectExpr("*", "0L AS first_copy", "1L AS copies")
    skewed = groups.filter("is_divided").select(*_SORT_COLUMNS, "copies")
    if not (count := skewed.count()):
        return all_rows
    skewed = broadcast_if_bounded(
        skewed.withColumn(ROW_KEY_COL, F.struct(*keys)).drop(*keys), count
    )
    same_key = F.struct(*keys) == F.col(ROW_KEY_COL)
    collapsed = (
        texts.join(skewed, same_key, "left_semi")
        .distinct()
        .join(skewed, same_key)
        .drop(ROW_KEY_COL)
    )
    return all_rows.join(skewed, same_key, "left_anti").unionByName(collapsed)


def _plan_shards(groups: DataFrame, shard_bytes: int) -> Slices:
    """Compute range boundaries for similarly sized shards from a size-weighted hash sample."""
    step = max(1, shard_bytes // _SAMPLES_PER_SHARD)
    sample = groups.filter(
        F.pmod(F.xxhash64("id", "version"), F.lit(step)) < F.col("size")
    )
    weight = F.greatest("size", F.lit(step))
    is_boundary = (
        F.sum(weight).over(Window.orderBy(*_SORT_COLUMNS)) % shard_bytes < weight
    )
    return Slices.at(
        sample.withColumn("crosses", is_boundary)
        .filter("crosses")
        .select(*_SORT_COLUMNS)
    )


@dataclass(frozen=True)
class _Packer:
    """Tokenises and packs a shard's documents in batches of about `run_bytes` bytes."""

    vocabulary: BpeVocabulary
    window: int
    end_id: int
    penalties: CutPenalties
    run_bytes: int

    def pack(
        self, shard_id: int, docs: Iterable[tuple[int, bytes]]
    ) -> Iterator[pa.RecordBatch]:
        sequence_id = shard_id * _SEQUENCES_PER_SHARD
        for doc_ids, texts in self._runs(docs):
            tokens, doc_bounds, sentence_ends = self._tokenised(texts)
            cuts = self._cuts(doc_bounds, sentence_ends)
            bounds = np.union1d(doc_bounds, cuts)
            starts = bounds[:-1]
            doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
            sequence_indices = np.searchsorted(cuts, starts, "right") - 1
            ids = [
                piece.tobytes() for piece in np.split(tokens.astype("<u4"), starts[1:])
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
                    "start": starts - doc_bounds[doc_indices],
                    "length": np.diff(bounds),
                    "ids": ids,
                    "doc_tokens": np.diff(doc_bounds)[doc_indices],
                    "sequence_id": sequence_id + sequence_indices,
                    "offset": starts - cuts[sequence_indices],
                }
            )
            sequence_id += len(cuts) - 1

    def _runs(
        self, docs: Iterable[tuple[int, bytes]]
    ) -> Iterator[tuple[list[int], list[bytes]]]:
        doc_ids, texts, batch_bytes = [], [], 0
        for doc_id, text in docs:
            if batch_bytes >= self.run_bytes:
                yield doc_ids, texts
                doc_ids, texts, batch_bytes = [], [], 0
            doc_ids.append(doc_id)
            texts.append(text)
            batch_bytes += len(text) + _ROW_BYTES
        yield doc_ids, texts

    def _tokenised(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token stream, document boundaries and sentence ends within documents."""
        ids, text_ends, sentence_ends = self.vocabulary.encode(texts)
        inner_ends = sentence_ends[~np.isin(sentence_ends, text_ends)]
        return (
            np.insert(ids, text_ends, self.end_id),
            np.append(0, text_ends) + np.arange(len(texts) + 1),
            inner_ends + np.searchsorted(text_ends, inner_ends),
        )

    def _cuts(self, doc_bounds: np.ndarray, sentence_ends: np.ndarray) -> np.ndarray:
        bounds = np.union1d(doc_bounds, sentence_ends)
        stride = min(self.penalties.long_sentence, self.window)
        mid_sentence_cuts = [
            np.arange(bounds[i] + stride, bounds[i + 1], stride)
            for i in np.flatnonzero(np.diff(bounds) > stride)
        ]
        positions = np.sort(np.concatenate([bounds, *mid_sentence_cuts]))
        penalties = np.full(len(positions), self.penalties.inside_sentence)
        penalties[np.searchsorted(positions, bounds)] = self.penalties.between_sentences
        penalties[np.searchsorted(positions, doc_bounds)] = 0
        return np.array(
            choose_cuts(positions.tolist(), penalties.tolist(), self.window)
        )
