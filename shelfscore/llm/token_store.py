"""Store a corpus as grammar-compressed token ids, in ascending `doc_id` order.

    <path>/blocks/   Parquet, one row per block of whole documents
    <path>/shards/   Parquet, one row per shard with its starting token offset

A shard is a range of documents encoded by a single task, one bounded-size block at a time.
Each block has its own Re-Pair grammar, stored with the expansion length of every rule, so a reader
fetches only the blocks it needs and expands only the symbols it needs. Files are committed by
Spark's writers, so any file system is supported and task retries leave no orphaned files.

A null or empty text is stored as just the end token. Every row is stored: null `doc_id`s sort
first, and rows with the same `doc_id` are ordered by text. Extra columns are ignored. A document
is never split across blocks, regardless of length, and empty input produces an empty store.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscore.llm.arrays import to_binary_array, lengths_to_offsets
from shelfscore.llm.grammar import Grammar, compress
from shelfscore.llm.id_ranges import IdRanges
from shelfscore.llm.tasks import WorkerSingleton, iter_slices, select_texts
from shelfscore.llm.tokenizer import DocumentEncoder, load_document_encoder

BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "terminals": pa.binary(),
        "rules": pa.binary(),
        "rule_lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)
SHARD_SCHEMA = "shard int, start long, n_tokens long"
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

# Small row groups let readers skip to a block and limit their memory usage.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


class TokenStore:
    """A compressed token store in the directory `path`.

    The read methods return `doc_id`, `start` (the token offset in the corpus), `n_tokens` and `ids`
    (little-endian unsigned 32-bit integers).
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        docs_per_shard: int = 4096,
        block_tokens: int = 1 << 18,
    ) -> None:
        """Tokenize and write `docs`, appending `end_id` to each. Never overwrites an existing store."""
        docs = select_texts(docs)
        encoder = load_document_encoder(self.spark, tokenizer_path, end_id)
        shard_ranges = IdRanges.of(docs, "doc_id", docs_per_shard)
        (
            docs.withColumn("shard", shard_ranges.number(col("doc_id")))
            .repartitionById(len(shard_ranges.starts), "shard")
            .sortWithinPartitions("doc_id", "text")
            .mapInArrow(
                partial(_write_blocks, encoder, block_tokens),
                from_arrow_schema(BLOCK_SCHEMA),
            )
            .write.options(**_PARQUET_OPTIONS)
            .parquet(f"{self.path}/blocks")
        )
        shard_sizes = (
            self.blocks().groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        # The unpartitioned window is safe: there is one row per shard, and IdRanges caps the shard count.
        end_offset = F.sum("n_tokens").over(Window.orderBy("shard"))
        shard_sizes.withColumn("start", end_offset - col("n_tokens")).write.parquet(
            f"{self.path}/shards"
        )

    def blocks(self) -> DataFrame:
        """Return the stored blocks without decompressing them."""
        return self.spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(
            f"{self.path}/blocks"
        )

    def read(self) -> DataFrame:
        """Read all documents."""
        return _decode_blocks(
            self._placed_blocks().selectExpr("*", "0L AS begin", "n_tokens AS end")
        )

    def read_documents(self, first_id: int, last_id: int) -> DataFrame:
        """Read the documents with `doc_id` from `first_id` to `last_id`, inclusive."""
        blocks = self._placed_blocks().where(
            f"last_doc_id >= {first_id:d} AND (first_doc_id <= {last_id:d} OR first_doc_id IS NULL)"
        )
        begin = _token_count_excluding(f"id >= {first_id:d}")
        end = _token_count_excluding(f"id > {last_id:d}")
        return _decode_blocks(
            blocks.selectExpr("*", f"{begin} AS begin", f"{end} AS end")
        )

    def read_tokens(self, start: int, stop: int) -> DataFrame:
        """Read the token ids at offsets [`start`, `stop`), with one row per overlapping document."""
        overlapping_shards = self._shards().where(
            f"start < {stop:d} AND start + n_tokens > {start:d}"
        )
        # Blocks do not store global offsets, so only a shard filter can be pushed down to the scan.
        min_shard, max_shard = overlapping_shards.selectExpr(
            "nvl(min(shard), 0)", "nvl(max(shard), -1)"
        ).first()
        blocks = self._placed_blocks().where(
            f"shard BETWEEN {min_shard} AND {max_shard}"
        )
        begin = f"greatest({start:d} - start, 0)"
        end = f"least({stop:d} - start, n_tokens)"
        return _decode_blocks(
            blocks.selectExpr("*", f"{begin} AS begin", f"{end} AS end")
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _placed_blocks(self) -> DataFrame:
        joined = self.blocks().join(broadcast(self._shards().drop("n_tokens")), "shard")
        return joined.withColumn("start", col("start") + col("start_in_shard"))


def _token_count_excluding(condition: str) -> str:
    """Build SQL that counts a block's tokens, excluding documents whose `id` matches `condition`."""
    lengths = f"zip_with(doc_ids, doc_lengths, (id, n) -> if({condition}, 0, n))"
    return f"aggregate({lengths}, 0L, (total, n) -> total + n)"


def _decode_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.where("begin < end").mapInArrow(
        _read_blocks, from_arrow_schema(DOCUMENT_SCHEMA)
    )


def _write_blocks(
    encoder: WorkerSingleton[DocumentEncoder],
    block_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield compressed blocks from `batches`, which must hold a single shard in sorted order."""
    doc_ids: list[int | None] = []
    token_ids = np.zeros(0, np.uint32)
    offsets = np.zeros(1, np.int64)
    tokens_written = 0
    for batch in iter_slices(batches, "text"):
        shard = batch["shard"][0].as_py()
        new_ids, new_offsets = encoder.get().encode(batch["text"])
        doc_ids += batch["doc_id"].to_pylist()
        offsets = np.concatenate([offsets, len(token_ids) + new_offsets[1:]])
        token_ids = np.concatenate([token_ids, new_ids])
        while len(token_ids) >= block_tokens:
            n_docs = int(np.searchsorted(offsets, block_tokens))
            n_tokens = int(offsets[n_docs])
            yield _encode_block(
                shard,
                tokens_written,
                doc_ids[:n_docs],
                offsets[: n_docs + 1],
                token_ids[:n_tokens],
            )
            doc_ids = doc_ids[n_docs:]
            offsets = offsets[n_docs:] - n_tokens
            token_ids = token_ids[n_tokens:]
            tokens_written += n_tokens
    if doc_ids:
        yield _encode_block(shard, tokens_written, doc_ids, offsets, token_ids)


def _encode_block(
    shard: int, start: int, doc_ids: list, offsets: np.ndarray, token_ids: np.ndarray
) -> pa.RecordBatch:
    row = {
        "shard": shard,
        "start_in_shard": start,
        "n_tokens": len(token_ids),
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "doc_ids": doc_ids,
        "doc_lengths": np.diff(offsets),
    }
    row |= {
        name: _to_byte_planes(values)
        for name, values in vars(compress(token_ids)).items()
    }
    return pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_slices(batches, "sequence"):
        for block in batch.to_pylist():
            grammar = Grammar(
                _from_byte_planes(block["terminals"]),
                _from_byte_planes(block["rules"]).reshape(-1, 2),
                _from_byte_planes(block["rule_lengths"]),
                _from_byte_planes(block["sequence"]),
            )
            begin, end = block["begin"], block["end"]
            offsets = lengths_to_offsets(np.array(block["doc_lengths"])).clip(
                begin, end
            )
            decoded = grammar.decode(begin, end).astype("<u4", copy=False)
            token_ids = to_binary_array(decoded, offsets - begin)
            columns = [
                block["doc_ids"],
                block["start"] + offsets[:-1],
                np.diff(offsets),
                token_ids,
            ]
            yield pa.record_batch(columns, schema=DOCUMENT_SCHEMA).filter(
                np.diff(offsets) > 0
            )


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Serialize `values` as a byte-width header followed by byte planes, least significant first."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = (
        (values.ravel() >> 8 * plane).astype(np.uint8).tobytes()
        for plane in range(width)
    )
    return bytes([width]) + b"".join(planes)


def _from_byte_planes(encoded: bytes) -> np.ndarray:
    planes = np.frombuffer(encoded, np.uint8)[1:].reshape(
        encoded[0], (len(encoded) - 1) // encoded[0]
    )
    return sum(plane.astype(np.int64) << 8 * i for i, plane in enumerate(planes))
