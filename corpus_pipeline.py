"""Build packed training sequences from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage consumes the full output of the previous one. Results are checkpointed to Parquet, so losing an executor
does not recompute earlier stages. All stages except the last preserve the ``documents`` schema.
"""

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbridge.llm import mixing, near_dedup, packing, quality_rules, substring_dedup
from tillbridge.llm.queries import PACKING_TOKENIZER, SOURCE_MIX, read_table
from tillbridge.llm.tokenizer import get_tokenizer_path
from tillbridge.session import build_session
from tillbridge.sources.workspace import new_folder_path, scratch_space


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that are too short, are repetitive, or match none of the corpus languages."""
    return quality_rules.drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words from all but the first document containing them, and recompute ``n_chars``."""
    deduped_df = substring_dedup.remove_repeated_passages(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, without truncation, to approximate each source's target size."""
    return mixing.sample_mix(docs, replace(SOURCE_MIX, cut_last=False))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each sampled document, with its sequence position, token IDs and their checksum.

    Duplicate rows get copy numbers and are assigned to different shards, so they are not adjacent during training.
    """
    packed_df = packing.pack_shards(
        packing.tokenize_and_split(docs, get_tokenizer_path(PACKING_TOKENIZER)),
        SOURCE_MIX.shards,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    position_cols = ("sequence_id", "offset", "shard", "copy")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, *position_cols, "token_ids"
    )


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Stage outputs are retained under ``spark.checkpoint.dir``. A stage's temporary files are deleted as soon as its
    output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = new_folder_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch_space(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
