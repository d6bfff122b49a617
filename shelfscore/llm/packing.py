"""Pack documents into fixed-capacity training sequences, splitting as few as possible.

Only the histogram of piece lengths is collected to the driver. The plan built from it maps each
(length, rank) pair to a position in a sequence, and the ranks are computed in parallel.

A null or empty text yields a single piece containing the end id. Every row is packed, even if its
`doc_id` is null or duplicated, and empty input yields no pieces. The result does not depend on
partitioning.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    row_number,
    struct,
    when,
    xxhash64,
)

from shelfscore.llm import packing_plan
from shelfscore.llm.arrays import to_binary_array, lengths_to_offsets, owners
from shelfscore.llm.tasks import map_slices, select_texts
from shelfscore.llm.tokenizer import load_document_encoder
from shelfscore.sources.scratch import stage

# Pieces of the same length are ranked in hash buckets of about this size to avoid hot keys.
PIECES_PER_BUCKET = 64
MAX_BUCKETS = 1 << 16

# Sorting the token ids fills the executor heap, so keep the encoders' working set small.
_CACHE_BYTES = 20 << 20
_SLICE_BYTES = 512 << 10


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize `docs`, append `end_id` to each, and split those longer than `capacity`.

    The first piece of a long document holds the remainder; all later pieces are full. The output
    columns are `doc_id`, `piece` (zero-based), `start` (offset within the document), `length` and
    `ids` (little-endian unsigned 32-bit integers). Extra columns in `docs` are ignored.
    """
    encoder = load_document_encoder(
        docs.sparkSession, tokenizer_path, end_id, _CACHE_BYTES
    )

    def chunk_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = encoder.get().encode(batch["text"])
        n_full, remainder = np.divmod(np.diff(offsets) - 1, capacity)
        piece_offsets = lengths_to_offsets(n_full + 1)
        doc_index = owners(piece_offsets)
        piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
        end = remainder[doc_index] + 1 + piece_index * capacity
        length = np.minimum(end, capacity)
        piece_tokens = to_binary_array(
            ids.astype("<u4", copy=False), lengths_to_offsets(length)
        )
        return [
            batch["doc_id"].take(doc_index),
            piece_index.astype(np.int32),
            end - length,
            length,
            piece_tokens,
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(select_texts(docs), chunk_batch, schema, slice_bytes=_SLICE_BYTES)


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int = 512, small_share: float = 0.25
) -> DataFrame:
    """Assign each piece a `sequence_id` (dense, zero-based) and an `offset`, leaving no gaps.

    `pieces` must have `doc_id`, `piece` and a `length` between 1 and `capacity`. Other columns are
    passed through, but existing `sequence_id` and `offset` columns are overwritten. See
    `packing_plan.plan_packing` for `groups` and `small_share`.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    layouts = packing_plan.plan_packing(histogram, capacity, groups, small_share)
    fields = packing_plan.PlacementRun._fields
    run_array = np.array(
        list(packing_plan.iter_placement_runs(layouts)), np.int64
    ).reshape(-1, len(fields))
    runs = pieces.sparkSession.createDataFrame(
        pa.table(list(run_array.T), names=fields)
    )

    join_condition = expr(
        "size = length AND rank >= first_rank AND rank < first_rank + count"
    )
    # Safe to broadcast: the number of runs depends on `capacity` and `groups`, not the piece count.
    return (
        _rank_pieces(pieces, histogram, capacity)
        .join(broadcast(runs), join_condition)
        .selectExpr(
            "row.*", "first_sequence + rank - first_rank AS sequence_id", "offset"
        )
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its concatenated `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _rank_pieces(
    pieces: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Return each piece as a `row` struct, with its `size` and its `rank` among pieces of that size."""
    counts = (histogram.get(length, 0) for length in range(capacity + 1))
    n_buckets = [min(count // PIECES_PER_BUCKET + 1, MAX_BUCKETS) for count in counts]
    bucketed = pieces.selectExpr(
        "struct(*) AS row",
        "length AS size",
        f"pmod(xxhash64(doc_id, piece), array{tuple(n_buckets)}[length]) AS bucket",
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("size").orderBy("bucket")
    ) - col("count")
    bucket_counts = bucketed.groupBy("size", "bucket").count()
    bucket_offsets = bucket_counts.select(
        "size", "bucket", preceding_count.alias("first")
    )
    # The row hash breaks ties between pieces with duplicate or null ids.
    sort_keys = "row.doc_id", "row.piece", xxhash64("row")
    bucket_window = Window.partitionBy("size", "bucket").orderBy(*sort_keys)
    rank_in_bucket = row_number().over(bucket_window)
    joined = bucketed.join(bucket_offsets, ["size", "bucket"])
    return joined.select(
        "row", "size", (col("first") + rank_in_bucket - 1).alias("rank")
    )
