"""Corpus operators exposed as ``query(spark, data_dir)`` functions that run over full tables in ``data_dir``."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbridge.llm import (
    lexical_search,
    mixing,
    near_dedup,
    neighbours,
    packing,
    pieces,
    quality_classifier,
    quality_rules,
    substring_dedup,
    toxicity,
    warc,
)
from tillbridge.llm.corpus import self_contained
from tillbridge.llm.token_counts import count_tokens
from tillbridge.llm.tokenizer import get_tokenizer_path
from tillbridge.sources.workspace import new_folder_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SOURCE_MIX = mixing.MixConfig(
    mixing.cycle_weights(5, 2, 1), block_words=8, cut_last=True
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to the fold. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _build_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


@self_contained
def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed a 4,096-token context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )


@self_contained
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces_df = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PACKING_TOKENIZER)
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


@self_contained
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a tree ensemble, holding out a fifth of the labels from training."""
    held_out = _in_fold(0, 5)
    features_df = quality_classifier.extract_features(
        read_table(spark, data_dir, "documents")
    )
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    model = quality_classifier.train_quality_model(features_df, labels_df)
    return _build_predictions(
        quality_classifier.score_quality(features_df, model), held_out, 0.3
    )


@self_contained
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return quality_rules.apply_quality_rules(read_table(spark, data_dir, "documents"))


@self_contained
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words from each document and report their sources."""
    return substring_dedup.find_repeated_passages(
        read_table(spark, data_dir, "documents")
    )


@self_contained
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to a corpus-sized mix with source weights 5, 2, 1, 5, ..."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_MIX)


@self_contained
def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose three-word shingles have a Jaccard similarity of at least 85%."""
    config = near_dedup.SimilarityConfig(shingle_words=3, percent=85)
    clusters_df = near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents"), config
    )
    # This query reports which ids are kept, so rows with the same id get the same flag.
    return clusters_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


@self_contained
def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back, failing if any part of an archive is unreadable."""
    archive_dir = new_folder_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    integrity_check = F.assert_true(
        F.col("problem").isNull(), F.concat_ws(" ", "problem", F.lit("in"), "file")
    ).isNull()
    return (
        warc.read_archives(spark, archive_dir)
        .filter(integrity_check)
        .selectExpr(
            "bigint(fields['page-id']) AS page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "bigint(fields['refers-to-page-id']) AS refers_to",
        )
    )


@self_contained
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, holding out a third of the documents from training.

    Documents labelled toxic are the confirmed positives. Non-toxic labels are used only to estimate the class prior.
    """
    held_out = _in_fold(1, 3)
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels").filter(~held_out)
    n_toxic, n_labelled = labels_df.selectExpr(
        "count_if(toxic = 1)", "count(toxic)"
    ).first()
    prior = (n_toxic + 1) / (n_labelled + 2)
    model = toxicity.train_toxicity_model(
        docs_df.filter(~held_out), labels_df.filter("toxic = 1"), prior
    )
    return _build_predictions(toxicity.score_toxicity(docs_df, model), held_out, 0.7)


@self_contained
def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings_df), embeddings_df.filter("vec_id % 100 = 0")
    )


@self_contained
def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the token ids and decoded text."""
    return pieces.round_trip(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


@self_contained
def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.search_documents(docs_df, benchmark_df)
