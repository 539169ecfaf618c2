"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are put in a seeded random order. That order is repeated for every epoch and split into blocks
of equal word count, so each block is a reproducible sample of its source. Blocks are apportioned to sources by highest
quotient and assigned to shards in that order, so every shard gets an integer quota per source and reflects the overall
mix. Each source fills its quotas with consecutive blocks. A document belongs to the block that contains its middle
word.
"""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbridge.llm.apportionment import allocate_capped_shares, sainte_lague
from tillbridge.llm.corpus import (
    Columns,
    arrow_schema,
    map_text_chunks,
    hash_uniform,
    with_surrogate_key,
)
from tillbridge.llm.texts import TextBuffer
from tillbridge.settings import require
from tillbridge.sources.workspace import materialize

# The plan has one row per source and is broadcast, so exceeding this limit raises an error.
MAX_SOURCES = 100_000

# Sources are sliced in proportion to their row counts. Many slices per partition even out skew from hash collisions.
_SLICES_PER_PARTITION = 16

_PLAN_SCHEMA = "source STRING, number INT, slices BIGINT, source_size BIGINT, target DOUBLE, words_by_shard ARRAY<BIGINT>"

# A mapping from source to weight (missing sources default to 0), or a function from the sorted sources to weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def cycle_weights(*weights: float) -> Weights:
    """Assign ``weights`` cyclically to the sources, sorted by code point with null last."""
    return lambda sources: list(
        itertools.islice(itertools.cycle(weights), len(sources))
    )


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``total_words`` (default: corpus size) that uses each source at most ``max_epochs`` times.

    Each source's quota is a whole number of blocks of ``block_words`` words. With ``cut_last``, the document that
    crosses the quota is truncated so the quota is met exactly; otherwise the total may be off by up to half a document.
    """

    weights: Weights
    total_words: int | None = None
    max_epochs: int = 3
    shards: int = 16
    block_words: int = 2048
    seed: int = 0
    cut_last: bool = False

    def __post_init__(self):
        require(
            min(self.max_epochs, self.shards, self.block_words) >= 1,
            "a mix needs an epoch, a shard and blocks",
        )
        require(
            self.total_words is None or self.total_words >= 0,
            "the size of a mix cannot be negative",
        )


def _compute_word_counts(chunk: pa.RecordBatch) -> Columns:
    return {
        **{name: chunk[name] for name in ("key", "doc_id", "source")},
        "size": TextBuffer(chunk["text"]).words().counts,
    }


def plan_quotas(
    sizes: Mapping[str | None, int], config: MixConfig
) -> dict[str | None, tuple[float, list[int]]]:
    """Return each source's target word count and per-shard block quotas, given the source sizes in words."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = (
        config.weights(sources)
        if callable(config.weights)
        else [config.weights.get(source, 0) for source in sources]
    )
    require(
        len(weights) == len(sources) and min(weights, default=0) >= 0,
        "each source needs a weight from 0",
    )
    total_words = (
        sum(sizes.values()) if config.total_words is None else config.total_words
    )
    targets = allocate_capped_shares(
        total_words, weights, [config.max_epochs * sizes[source] for source in sources]
    )

    num_blocks = round(sum(targets) / config.block_words)
    cumulative_blocks = zip(
        *(
            sainte_lague(targets, num_blocks * shard // config.shards)
            for shard in range(config.shards + 1)
        )
    )
    quotas = (
        [end - start for start, end in itertools.pairwise(offsets)]
        for offsets in cumulative_blocks
    )
    return {
        source: (float(target), quota)
        for source, target, quota in zip(sources, targets, quotas)
    }


def _build_mix_plan(word_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Build one plan row per source, where ``words_by_shard`` is its cumulative word quota through each shard."""
    spark = word_counts.sparkSession
    source_stats = (
        word_counts.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    require(
        len(source_stats) <= MAX_SOURCES, f"a mix has at most {MAX_SOURCES} sources"
    )
    quotas = plan_quotas({source: size for source, size, _ in source_stats}, config)
    total_rows = sum(num_rows for _, _, num_rows in source_stats)
    total_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    schema, plan = arrow_schema(_PLAN_SCHEMA), []
    for source_id, (source, size, num_rows) in enumerate(source_stats):
        target, quota = quotas[source]
        words_by_shard = [
            config.block_words * num_blocks
            for num_blocks in itertools.accumulate(quota)
        ]
        num_slices = math.ceil(total_slices * num_rows / total_rows)
        plan.append(
            dict(
                zip(
                    schema.names,
                    (source, source_id, num_slices, size, target, words_by_shard),
                )
            )
        )
    return spark.createDataFrame(pa.Table.from_pylist(plan, schema))


def _select_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    texts = documents.select(
        "key", "doc_id", F.col("row.source").cast("string").alias("source"), "text"
    )
    word_counts = materialize(
        map_text_chunks(
            texts,
            _compute_word_counts,
            "key BIGINT, doc_id BIGINT, source STRING, size BIGINT",
        )
    )
    plan = _build_mix_plan(word_counts, config).withColumnRenamed("source", "planned")

    # A document's word offset in its source is the running sum within its slice plus the total of all earlier slices.
    randomized_docs = (
        word_counts.join(
            F.broadcast(plan.select("planned", "number", "slices")),
            F.expr("source <=> planned"),
        )
        .withColumn("draw", hash_uniform(F.lit(config.seed), "key"))
        .select(
            "key",
            "doc_id",
            "size",
            "number",
            "draw",
            F.floor(F.col("draw") * F.col("slices")).alias("slice"),
        )
    )
    slice_offset = F.sum("words").over(
        Window.partitionBy("number").orderBy("slice")
    ) - F.col("words")
    slices = (
        randomized_docs.groupBy("number", "slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("words_before", slice_offset)
    )
    offset_in_slice = F.sum("size").over(
        Window.partitionBy("number", "slice").orderBy("draw", "key")
    ) - F.col("size")
    quota_sql = "element_at(words_by_shard, -1)"
    offset_sql = "(epoch * source_size + start)"
    words_sql = (
        f"least(size, {quota_sql} - {offset_sql})" if config.cut_last else "size"
    )
    shard_sql = (
        f"size(filter(words_by_shard, end -> end <= {offset_sql} + {words_sql} DIV 2))"
    )
    copy_lambda_sql = (
        f"epoch -> struct(epoch AS copy, {shard_sql} AS shard, {words_sql} AS words)"
    )
    candidates_sql = (
        f"transform(sequence(0, {config.max_epochs - 1}), {copy_lambda_sql})"
    )
    copies_sql = f"filter({candidates_sql}, copy -> copy.words > 0 AND copy.shard < {config.shards})"
    # The broadcast is bounded: one slice per source plus a fixed number per shuffle partition.
    return (
        randomized_docs.join(F.broadcast(slices), ["number", "slice"])
        .withColumn("start", F.col("words_before") + offset_in_slice)
        .join(F.broadcast(plan), "number")
        .withColumn("copies", F.expr(copies_sql))
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document describing how it is sampled into the mix.

    The columns are ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, ``taken`` (words sampled
    from the document, including repeats) and ``shards`` (the shard of each copy). Copy counts within a source differ
    by at most one. The result is deterministic for a given seed, regardless of input partitioning.

    Null is treated as a regular source. Documents without words are never sampled. Duplicate rows are sampled
    independently.
    """
    selection = _select_documents(
        with_surrogate_key(docs.select("doc_id", "text", "source")), config
    )
    sampled_words_sql = (
        "aggregate(copies.words, 0L, (total, words) -> total + words) AS taken"
    )
    return selection.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words_sql,
        "copies.shard AS shards",
    )


def _materialize_rows(docs: DataFrame, config: MixConfig) -> DataFrame:
    documents = with_surrogate_key(docs)
    copies = _select_documents(documents, config).select(
        "key", "size", F.inline("copies")
    )
    sampled_rows = documents.select("key", "row").join(
        copies.hint("shuffle_hash"), "key"
    )
    if not config.cut_last:
        return sampled_rows
    words = F.split("row.text", r"(?<=\S)(?=\s)")
    truncated_row = F.col("row").withField(
        "text", F.array_join(F.slice(words, 1, F.col("words").cast("int")), "")
    )
    return sampled_rows.withColumn(
        "row",
        F.when(F.col("words") < F.col("size"), truncated_row).otherwise(F.col("row")),
    )


def sample_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled documents with all their columns, one row per copy selected by ``mix_sources``."""
    return _materialize_rows(docs, config).select("row.*")


def sample_sharded_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``sample_mix`` rows with zero-based ``shard`` and ``copy`` columns, replacing any existing ones."""
    return _materialize_rows(docs.drop("shard", "copy"), config).select(
        "row.*", "shard", "copy"
    )
