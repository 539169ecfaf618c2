"""Best-fit packing of documents into training sequences with little padding. Only oversized documents are split."""

from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbridge.llm.corpus import Columns, document_id, map_text_chunks, sanitized_text
from tillbridge.llm.packing_plan import Placement, plan_packing
from tillbridge.llm.texts import (
    as_list,
    counts_to_offsets,
    get_byte_buffers,
    indices_within_groups,
    array_from_buffers,
)
from tillbridge.llm.tokenizer import BroadcastTokenizer
from tillbridge.operators.numbering import number_rows
from tillbridge.settings import require
from tillbridge.sources.workspace import materialize

CAPACITY = 2048
ID_BYTES = 4

# Every shard's packing plan is broadcast, so the shard count is capped. Exceeding the cap raises an error.
MAX_SHARDS = 256

# Limits on the number of pre-tokens cached per task and encoded per tokenizer call.
_MAX_CACHE_ENTRIES = 500_000
_ENCODE_BATCH_SIZE = 20_000


class _DocumentSplitter:
    """Tokenizes batches of documents and splits them into pieces. Each task works on its own copy."""

    def __init__(self, tokenizer: BroadcastTokenizer, capacity: int, eos_id: int):
        self.tokenizer = tokenizer
        self.capacity = capacity
        self.end_mark = eos_id.to_bytes(ID_BYTES, "little")
        self.known: dict[str, bytes] = {}

    def _ids(self, pre_tokens: list[str]) -> list[bytes]:
        if len(self.known) > _MAX_CACHE_ENTRIES:
            self.known = {}
        cache = self.known
        uncached = [pre_token for pre_token in pre_tokens if pre_token not in cache]
        for start in range(0, len(uncached), _ENCODE_BATCH_SIZE):
            batch = uncached[start : start + _ENCODE_BATCH_SIZE]
            cache.update(
                zip(
                    batch,
                    (
                        array("I", ids).tobytes()
                        for ids in self.tokenizer.get().encode(batch)
                    ),
                )
            )
        return [cache[pre_token] for pre_token in pre_tokens]

    def __call__(self, chunk: pa.RecordBatch) -> Columns:
        pre_tokens, offsets = self.tokenizer.get().split(chunk["text"])
        encoded = pa.array(
            [*self._ids(as_list(pre_tokens.dictionary)), self.end_mark],
            pa.large_binary(),
        )
        indices_with_eos = np.insert(
            pre_tokens.indices.to_numpy(), offsets[1:], len(encoded) - 1
        )
        ids, id_offsets = get_byte_buffers(encoded.take(indices_with_eos))
        doc_offsets = id_offsets[offsets + np.arange(len(offsets))] // ID_BYTES

        piece_counts = -(-np.diff(doc_offsets) // self.capacity)
        doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_indices = indices_within_groups(piece_counts)
        piece_offsets = np.append(
            doc_offsets[doc_indices] + piece_indices * self.capacity, doc_offsets[-1]
        )
        return {
            **{
                name: chunk[name].take(doc_indices)
                for name in chunk.column_names
                if name != "text"
            },
            "piece": piece_indices,
            "start": piece_indices * self.capacity,
            "length": np.diff(piece_offsets),
            "token_ids": array_from_buffers(ids, piece_offsets * ID_BYTES, pa.binary()),
        }


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result every ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document,
    its ``length``, and ``token_ids`` as little-endian uint32 values, followed by the passthrough columns in
    ``carried``. A null or empty text yields one piece containing only the EOS id.
    """
    require(capacity >= 1, "a sequence holds at least one token")
    splitter = _DocumentSplitter(
        BroadcastTokenizer(docs_df.sparkSession, tokenizer_file), capacity, eos_id
    )
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, token_ids BINARY"
    schema += (
        f", {docs_df.select(*carried).schema.toNullable().toDDL()}" if carried else ""
    )
    return map_text_chunks(
        docs_df.select(document_id(), sanitized_text(), *carried), splitter, schema
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = CAPACITY,
    num_groups: int = 256,
    small_fraction: float = 1 / 4,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    A single plan is computed for the whole table from the ``length`` histogram; see ``plan_packing`` for ``num_groups``
    and ``small_fraction``. The plan's size depends only on the capacity, so it is broadcast. Pieces of equal length
    fill its slots in a seeded order. Ranking is range-partitioned, so a frequent length does not skew one task.

    Duplicate rows are packed separately. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    keyed_df = _stored(pieces_df)
    placements_df = _assign_placements(
        keyed_df.selectExpr("*", "0 AS shard", "0 AS copy"),
        capacity,
        num_groups,
        small_fraction,
        seed,
    )
    return keyed_df.join(placements_df.hint("shuffle_hash"), "key").select(
        "row.*", "sequence_id", "offset"
    )


def pack_shards(
    pieces_df: DataFrame,
    num_shards: int | None = None,
    capacity: int = CAPACITY,
    num_groups: int = 256,
    small_fraction: float = 1 / 4,
    seed: int = 0,
) -> DataFrame:
    """Like ``pack_pieces``, but pack each ``shard`` of a mix into its own sequence range to keep duplicates apart.

    Expects the ``shard`` and ``copy`` columns from ``sample_sharded_mix``, unless ``num_shards`` is given. In that
    case duplicate pieces are numbered here, and a document's copies are assigned to evenly spaced shards.
    """
    require(
        num_shards is None or 1 <= num_shards <= MAX_SHARDS,
        f"there are 1 to {MAX_SHARDS} shards",
    )
    keyed_df = _stored(pieces_df)
    if num_shards is None:
        sharded_df = keyed_df.selectExpr(
            "*",
            *(f"zeroifnull(int(row.{name})) AS {name}" for name in ("shard", "copy")),
        )
    else:
        row_hash = F.xxhash64(F.col("row").dropFields("shard", "copy"))
        duplicate_window = Window.partitionBy("digest")
        sharded_df = (
            keyed_df.select(
                "key",
                F.expr("struct(row.doc_id, row.piece, row.length) AS row"),
                row_hash.alias("digest"),
            )
            .withColumn(
                "copy", F.row_number().over(duplicate_window.orderBy("key")) - 1
            )
            .withColumn(
                "apart",
                F.floor(
                    F.col("copy") * num_shards / F.count("*").over(duplicate_window)
                ),
            )
            .withColumn(
                "shard",
                F.expr(
                    f"int((pmod(xxhash64({seed}, row.doc_id), {num_shards}) + apart) % {num_shards})"
                ),
            )
        )
        sharded_df = materialize(sharded_df)
    placements_df = _assign_placements(
        sharded_df, capacity, num_groups, small_fraction, seed
    )
    packed_df = keyed_df.join(placements_df.hint("shuffle_hash"), "key").withColumn(
        "row", F.col("row").dropFields("shard", "copy")
    )
    return packed_df.select("row.*", "shard", "copy", "sequence_id", "offset")


def _stored(pieces_df: DataFrame) -> DataFrame:
    pieces_df = pieces_df.drop("sequence_id", "offset")
    return materialize(
        pieces_df.select(
            F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")
        )
    )


def _plan_shards(
    spark: SparkSession, histograms: dict[int, dict[int, int]], *plan_args: float
) -> DataFrame:
    """Plan each shard in its own task and return all placements, with ranks and sequence ids numbered globally."""
    shards = sorted(histograms)
    column_names = ["shard", *Placement._fields]
    piece_counts = {
        (shard, length): count
        for shard in shards
        for length, count in sorted(histograms[shard].items())
    }
    rank_offsets = dict(
        zip(piece_counts, counts_to_offsets(np.array(list(piece_counts.values()))))
    )

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shards[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            rows = [
                (shard, *placement)
                for placement in plan_packing(histograms[shard], *plan_args)
            ]
            yield pa.record_batch(list(np.array(rows, np.int64).T), column_names)

    plans_df = spark.range(0, len(shards), 1, max(len(shards), 1)).mapInArrow(
        plan_partition, " BIGINT, ".join(column_names) + " BIGINT"
    )
    table = plans_df.toArrow()
    columns = {name: table[name].to_numpy().copy() for name in column_names}
    sequence_offset = 0
    columns["first_rank"] += np.array(
        [rank_offsets[key] for key in zip(columns["shard"], columns["length"])],
        np.int64,
    )
    sequence_ends = columns["first_sequence"] - (
        -columns["pieces"] // columns["per_sequence"]
    )
    for shard_mask in (columns["shard"] == shard for shard in shards):
        columns["first_sequence"][shard_mask] += sequence_offset
        sequence_offset += sequence_ends[shard_mask].max()
    return spark.createDataFrame(pa.table(columns))


def _assign_placements(
    sharded_df: DataFrame,
    capacity: int,
    num_groups: int,
    small_fraction: float,
    seed: int,
) -> DataFrame:
    """Return ``sequence_id`` and ``offset`` per ``key``, given materialized pieces with ``shard`` and ``copy``."""
    require(
        num_groups >= 1 and 0 < small_fraction <= 1,
        "packing needs a group and a share of the capacity from 0 to 1",
    )
    sort_hash = F.xxhash64(F.lit(seed), "row.doc_id", "row.piece", "copy").alias("draw")
    lengths_df = sharded_df.select("key", "shard", "copy", "row.length", sort_hash)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histograms = defaultdict(dict)
    for shard, length, count in (
        lengths_df.groupBy("shard", valid_length)
        .count()
        .head(MAX_SHARDS * capacity + 1)
    ):
        require(length, f"every piece must have a length from 1 to {capacity}")
        histograms[shard][length] = count
    require(len(histograms) <= MAX_SHARDS, f"there are at most {MAX_SHARDS} shards")
    return (
        number_rows(lengths_df, ["shard", "length", "draw", "key"], "rank", after=-1)
        .join(
            F.broadcast(
                _plan_shards(
                    sharded_df.sparkSession,
                    histograms,
                    capacity,
                    num_groups,
                    small_fraction,
                )
            ),
            ["shard", "length"],
        )
        .filter("rank >= first_rank AND rank < first_rank + pieces")
        .selectExpr(
            "key",
            "shard",
            "copy",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``length`` and ``pieces`` (for attention masks)."""
    return packed_df.groupBy("sequence_id").agg(
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY `offset`)").alias(
            "token_ids"
        ),
        F.sum("length").alias("length"),
        F.sort_array(
            F.collect_list(F.struct("offset", "length", "doc_id", "piece"))
        ).alias("pieces"),
    )
