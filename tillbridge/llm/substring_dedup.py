"""Detect exact and near-duplicate passages across documents using collinear chaining.

1. Winnowing selects a subset of each text's word k-grams as seeds.
2. Each seed is joined only to its first occurrence in the corpus. A passage shared by a million documents therefore
   produces a million matches rather than all pairs, and a document has at most one match per seed.
3. The matches between a document and each earlier (source) document are chained.
4. Each chain is aligned against the corresponding excerpt of its source document.
5. The first document containing a seed may contain only part of the passage. So wherever seeds match but the
   alignments leave words uncovered, each phrase (an n-gram of the minimum passage length) is joined to its own first
   occurrence. This finds every exact duplicate, again without an all-pairs join.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.llm.chaining import (
    SeedRun,
    align_chain,
    find_collinear_chains,
    find_diagonal_runs,
    window_minima,
    winnow,
)
from tillbridge.llm.corpus import (
    Columns,
    arrow_schema,
    map_text_chunks,
    apply_text_udf,
    with_surrogate_key,
)
from tillbridge.llm.texts import (
    GOLDEN_RATIO_64,
    TextBuffer,
    as_list,
    count_hashes_per_owner,
    indices_within_groups,
    array_from_buffers,
    rolling_hashes,
)
from tillbridge.operators.keyed import first_per_key, lookup_join, bloom_filter_join
from tillbridge.settings import require
from tillbridge.sources.workspace import materialize

# Alignment compares word hashes truncated to 32 bits.
_WORD_HASH_BYTES = 4

# Maximum number of words an alignment may extend beyond the outermost seeds of its chain.
_MAX_EXTENSION_WORDS = 100

_SEED_SCHEMA = "seed BIGINT, key BIGINT, x INT, is_first BOOLEAN"
_CHAIN_SCHEMA = "key BIGINT, source BIGINT, y BIGINT, words BIGINT, runs BINARY"
_PASSAGES_TYPE = """ARRAY<STRUCT<
    start: BIGINT, end: BIGINT, source_doc_id: BIGINT, source_start: BIGINT, source_end: BIGINT, edits: BIGINT>>"""
_ALIGNED_SCHEMA = f"key BIGINT, passages {_PASSAGES_TYPE}, uncut ARRAY<STRUCT<phrase: BIGINT, seed: BIGINT, x: BIGINT>>"
_PHRASE_SCHEMA = "phrase BIGINT, source BIGINT, source_doc_id BIGINT, y BIGINT"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Deduplication thresholds: ``min_words`` or more consecutive words matching earlier text at ``min_identity``.

    Seeds are n-grams of ``seed_words`` words, one selected from every ``window`` consecutive n-grams, so any shared
    sequence of ``seed_words + window - 1`` words contains a seed. Shorter sequences may contain one by chance, and one
    seed is enough to align a whole passage, so 100-word passages at 90 percent identity are rarely missed.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 7
    window: int = 9

    def __post_init__(self):
        require(
            self.seed_words >= 1 and self.window >= 1,
            "seeds and their window need a length",
        )
        require(
            self.seed_words + self.window - 1 <= self.min_words,
            "the shortest passage must be sure to hold a seed",
        )
        require(
            0.5 <= self.min_identity <= 1,
            "the identity of a passage lies between 0.5 and 1",
        )


def _is_run_start(seeds: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the seeds that differ from the previous seed or start a new text."""
    return (np.diff(seeds, prepend=seeds[:1]) != 0) | (
        np.diff(text_indices, prepend=-1) != 0
    )


def _extract_seeds(repeats: SubstringDedupConfig, chunk: pa.RecordBatch) -> Columns:
    """Extract seeds and their word positions. ``is_first`` is true for only one row per text and seed."""
    texts = TextBuffer(chunk["text"])
    words = texts.words()
    ngram_hashes = rolling_hashes(texts.hashes(words), repeats.seed_words)
    positions = winnow(
        ngram_hashes, words.remaining() - repeats.seed_words + 1, repeats.window
    )
    seeds = ngram_hashes[positions]
    text_indices = words.owners[positions]

    # Periodic text repeats the same seed. Keep one per window and number them so that they can still be chained.
    is_run_start = _is_run_start(seeds, text_indices)
    window_indices = (
        positions - np.maximum.accumulate(np.where(is_run_start, positions, 0))
    ) // repeats.window
    keep_mask = is_run_start | (np.diff(window_indices, prepend=0) != 0)
    seeds = (seeds + window_indices.astype(np.uint64))[keep_mask]
    text_indices = text_indices[keep_mask]
    positions = positions[keep_mask]

    # A seed that recurs within a text is also emitted salted with its occurrence rank. It then matches the same
    # repetition in an earlier document if there is one, and falls back to the first occurrence otherwise.
    order = np.lexsort((seeds, text_indices))
    ranks = np.empty(len(seeds), np.uint64)
    group_starts = np.flatnonzero(_is_run_start(seeds[order], text_indices[order]))
    ranks[order] = indices_within_groups(np.diff(group_starts, append=len(seeds)))
    row_indices = np.concatenate([np.arange(len(seeds)), np.flatnonzero(ranks)])
    return {
        "seed": np.concatenate(
            [seeds + ranks * GOLDEN_RATIO_64, seeds[ranks > 0]]
        ).view(np.int64),
        "key": chunk["key"].take(text_indices[row_indices]),
        "x": (positions - words.bounds[text_indices])[row_indices],
        "is_first": np.arange(len(row_indices)) < len(seeds),
    }


def _match_seeds(seeds: DataFrame) -> DataFrame:
    """Join each seed to its first occurrence in an earlier document and collect the ``matches`` per ``key``."""
    first_occurrences = (
        seeds.filter("is_first")
        .groupBy("seed")
        .agg(
            F.min("key").alias("source"),
            F.min_by("x", "key").alias("y"),
            F.count("*").alias("documents"),
        )
        .filter("documents > 1")
        .drop("documents")
    )
    matches = lookup_join(seeds, first_occurrences, "seed", ["key"], "inner").filter(
        "key <> source"
    )
    return matches.groupBy("key").agg(
        F.collect_list(F.struct("is_first", "source", "x", "y")).alias("matches")
    )


def _build_chains(
    repeats: SubstringDedupConfig, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one row per chain, with the offset (``y``) and length (``words``) of the source excerpt to align."""
    for batch in batches:
        rows = []
        for key, matches in zip(batch["key"].to_pylist(), batch["matches"]):
            matches_by_priority = sorted(zip(*map(as_list, matches.values.flatten())))
            best_match_by_position = {
                x: (source, x, y) for _, source, x, y in matches_by_priority
            }
            for source, source_matches in itertools.groupby(
                sorted(best_match_by_position.values()), itemgetter(0)
            ):
                runs = find_diagonal_runs(
                    [match[1:] for match in source_matches], 2 * repeats.window
                )
                for chain in find_collinear_chains(runs, repeats.seed_words):
                    y = max(chain[0].y - _MAX_EXTENSION_WORDS, 0)
                    num_words = (
                        chain[-1].y
                        + chain[-1].span
                        + repeats.seed_words
                        + _MAX_EXTENSION_WORDS
                        - y
                    )
                    rows.append(
                        (key, source, y, num_words, np.array(chain, "<i4").tobytes())
                    )
        yield pa.record_batch(list(zip(*rows)), schema)


def _word_hashes(chunk: pa.RecordBatch) -> Columns:
    texts = TextBuffer(chunk["text"])
    words = texts.words()
    hashes = array_from_buffers(
        texts.hashes(words).astype("<u4").view(np.uint8),
        words.bounds * _WORD_HASH_BYTES,
        pa.binary(),
    )
    return {"source": chunk["key"], "source_doc_id": chunk["doc_id"], "hashes": hashes}


def _build_chains_with_excerpts(
    documents: DataFrame, seeds: DataFrame, repeats: SubstringDedupConfig
) -> DataFrame:
    """Collect the ``chains`` per ``key``, each with the word hashes of the surrounding source excerpt."""
    chain_fn = partial(_build_chains, repeats, arrow_schema(_CHAIN_SCHEMA))
    chains = materialize(_match_seeds(seeds).mapInArrow(chain_fn, _CHAIN_SCHEMA))
    source_keys = chains.selectExpr("source AS key").distinct()
    source_docs = bloom_filter_join(
        documents.select("key", "doc_id", "text"), source_keys, "key", "left_semi"
    )
    source_hashes = map_text_chunks(
        source_docs, _word_hashes, "source BIGINT, source_doc_id BIGINT, hashes BINARY"
    )
    excerpt = F.expr(
        f"substring(hashes, int(y * {_WORD_HASH_BYTES} + 1), int(words * {_WORD_HASH_BYTES})) AS excerpt"
    )
    return (
        lookup_join(chains, source_hashes, "source", ["key"], "inner")
        .groupBy("key")
        .agg(
            F.collect_list(F.struct("source_doc_id", "y", "runs", excerpt)).alias(
                "chains"
            )
        )
    )


def _align_chain(
    repeats: SubstringDedupConfig, word_hashes: np.ndarray, chain: dict
) -> Iterator[dict]:
    """Yield the passages aligned along one chain, with their word offsets in both documents."""
    runs = np.frombuffer(chain["runs"], "<i4").reshape(-1, 3)
    y = chain["y"]
    x = max(int(runs[0, 0]) - _MAX_EXTENSION_WORDS, 0)
    doc_excerpt = word_hashes[
        x : runs[-1, 0] + runs[-1, 2] + repeats.seed_words + _MAX_EXTENSION_WORDS
    ].tolist()
    source_excerpt = np.frombuffer(chain["excerpt"], "<u4").tolist()
    relative_runs = [SeedRun(*run) for run in (runs - (x, y, 0)).tolist()]
    for alignment in align_chain(
        doc_excerpt, source_excerpt, relative_runs, repeats.min_identity
    ):
        if alignment.x_end - alignment.x >= repeats.seed_words:
            yield {
                "start": x + alignment.x,
                "end": x + alignment.x_end,
                "source_doc_id": chain["source_doc_id"],
                "source_start": y + alignment.y,
                "source_end": y + alignment.y_end,
                "edits": alignment.edits,
            }


def _group_overlapping_passages(
    passages: list[dict], min_words: int
) -> list[list[dict]]:
    """Group overlapping or adjacent passages, dropping contained passages and groups shorter than ``min_words``."""

    def sort_key(candidate: dict) -> tuple:
        return (
            candidate["start"],
            -candidate["end"],
            candidate["edits"],
            candidate["source_doc_id"] or 0,
            candidate["source_start"],
        )

    groups: list[list[dict]] = []
    for passage in sorted(passages, key=sort_key):
        if not groups or passage["start"] > groups[-1][-1]["end"]:
            groups.append([passage])
        elif passage["end"] > groups[-1][-1]["end"]:
            groups[-1].append(passage)
    return [
        group for group in groups if group[-1]["end"] - group[0]["start"] >= min_words
    ]


def _align_documents(repeats: SubstringDedupConfig, chunk: pa.RecordBatch) -> Columns:
    """Return each candidate text's aligned ``passages`` and the ``uncut`` phrases that may still be duplicates."""
    texts = TextBuffer(chunk["text"])
    words = texts.words()
    word_hashes = texts.hashes(words)
    passages = []
    is_matched = np.zeros(len(word_hashes), bool)
    is_covered = np.zeros(len(word_hashes), bool)
    for (doc_start, doc_end), chains in zip(
        itertools.pairwise(words.bounds), chunk["chains"]
    ):
        doc_passages = []
        doc_hashes = word_hashes[doc_start:doc_end].astype(np.uint32)
        for chain in chains.as_py():
            doc_passages.extend(_align_chain(repeats, doc_hashes, chain))
            for x, _, span in (
                np.frombuffer(chain["runs"], "<i4").reshape(-1, 3).tolist()
            ):
                is_matched[doc_start + x : doc_start + x + span + 1] = True
        for group in _group_overlapping_passages(doc_passages, repeats.min_words):
            is_covered[doc_start + group[0]["start"] : doc_start + group[-1]["end"]] = (
                True
            )
        passages.append(doc_passages)

    # An earlier document with the same phrase selects the same seed in each window, so all of them must have matched.
    ngram_hashes = rolling_hashes(word_hashes, repeats.seed_words)
    seeds = window_minima(ngram_hashes, repeats.window)
    windows_per_phrase = repeats.min_words - repeats.seed_words - repeats.window + 2
    is_candidate = window_minima(
        np.isin(seeds, ngram_hashes[is_matched]), windows_per_phrase
    ) & (words.remaining() >= repeats.min_words)
    is_uncovered_candidate = is_candidate & ~window_minima(
        is_covered, repeats.min_words
    )
    positions = np.flatnonzero(is_uncovered_candidate)
    phrases = {
        "phrase": rolling_hashes(word_hashes, repeats.min_words)[positions].view(
            np.int64
        ),
        "seed": seeds[positions].view(np.int64),
        "x": positions - words.bounds[words.owners[positions]],
    }
    offsets = np.searchsorted(positions, words.bounds).astype(np.int32)
    candidate_indices = np.flatnonzero(
        words.totals(is_covered | is_uncovered_candidate)
    )
    return {
        "key": chunk["key"].take(candidate_indices),
        "passages": [passages[text_index] for text_index in candidate_indices],
        "uncut": pa.ListArray.from_arrays(
            offsets, pa.record_batch(phrases).to_struct_array()
        ).take(candidate_indices),
    }


def _extract_phrases(repeats: SubstringDedupConfig, chunk: pa.RecordBatch) -> Columns:
    """Extract each text's distinct phrases whose first seed is in ``seeds``, with their first positions."""
    texts = TextBuffer(chunk["text"])
    words = texts.words()
    word_hashes = texts.hashes(words)
    seeds = window_minima(
        rolling_hashes(word_hashes, repeats.seed_words), repeats.window
    ).view(np.int64)
    is_candidate = np.isin(seeds, chunk["seeds"].flatten().to_numpy())
    positions = np.flatnonzero(is_candidate & (words.remaining() >= repeats.min_words))
    phrases = rolling_hashes(word_hashes, repeats.min_words)[positions]
    text_indices = words.owners[positions]
    is_first = count_hashes_per_owner(phrases, text_indices)[1]
    return {
        "phrase": phrases[is_first].view(np.int64),
        "source": chunk["key"].take(text_indices[is_first]),
        "source_doc_id": chunk["doc_id"].take(text_indices[is_first]),
        "y": (positions - words.bounds[text_indices])[is_first],
    }


def _find_repeated_phrases(
    documents: DataFrame,
    seeds: DataFrame,
    aligned: DataFrame,
    repeats: SubstringDedupConfig,
) -> DataFrame:
    """Collect, per ``key``, the uncovered ``phrases`` found in an earlier document, with their first occurrences."""
    uncovered_phrases = aligned.select("key", F.inline("uncut"))
    candidate_seeds = bloom_filter_join(
        seeds.filter("is_first"),
        uncovered_phrases.select("seed").distinct(),
        "seed",
        "left_semi",
    )
    seeds_by_doc = candidate_seeds.groupBy("key").agg(
        F.collect_list("seed").alias("seeds")
    )
    candidate_docs = bloom_filter_join(
        documents.select("key", "doc_id", "text"), seeds_by_doc, "key"
    )
    first_occurrences = first_per_key(
        map_text_chunks(
            candidate_docs, partial(_extract_phrases, repeats), _PHRASE_SCHEMA
        ),
        ["phrase"],
        ["source"],
    )
    matches = lookup_join(
        uncovered_phrases.drop("seed"),
        first_occurrences,
        "phrase",
        ["key", "x"],
        "inner",
    ).filter("source < key")
    return matches.groupBy("key").agg(
        F.collect_list(F.struct("source", "source_doc_id", "x", "y")).alias("phrases")
    )


def _merge_phrases_into_passages(phrases: list[dict], min_words: int) -> Iterator[dict]:
    """Convert duplicate phrases to passages, merging overlapping or adjacent ones on the same diagonal."""
    sorted_phrases = sorted(phrases, key=itemgetter("source", "x"))
    for (_, source_doc_id), source_phrases in itertools.groupby(
        sorted_phrases, itemgetter("source", "source_doc_id")
    ):
        for x, y, span in find_diagonal_runs(
            [(phrase["x"], phrase["y"]) for phrase in source_phrases], min_words
        ):
            yield {
                "start": x,
                "end": x + span + min_words,
                "source_doc_id": source_doc_id,
                "source_start": y,
                "source_end": y + span + min_words,
                "edits": 0,
            }


def _remove_passages(
    repeats: SubstringDedupConfig,
    column: pa.Array,
    passages: pa.Array,
    phrases: pa.Array,
) -> Columns:
    """Remove aligned passages and duplicate phrases from each text. ``text`` is null if nothing is removed."""
    texts = TextBuffer(column)
    words = texts.words()
    result = {
        "text": [None] * len(texts),
        "removed_words": [0] * len(texts),
        "passages": [[]] * len(texts),
    }
    for text_index in np.flatnonzero(passages.is_valid()):
        doc_start, doc_end = words.bounds[text_index : text_index + 2]
        doc_passages = [
            *passages[text_index].as_py(),
            *_merge_phrases_into_passages(
                phrases[text_index].as_py() or [], repeats.min_words
            ),
        ]
        if not (groups := _group_overlapping_passages(doc_passages, repeats.min_words)):
            continue
        word_starts = np.append(
            words.starts[doc_start:doc_end], texts.bounds[text_index + 1] - 1
        )
        removed_ranges = [(group[0]["start"], group[-1]["end"]) for group in groups]
        boundaries = [
            texts.bounds[text_index],
            *word_starts[np.ravel(removed_ranges)],
            word_starts[-1],
        ]
        remaining_text = b"".join(
            texts.data[start:end].tobytes()
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        result["text"][text_index] = (
            remaining_text.rstrip()
            if removed_ranges[-1][1] == doc_end - doc_start
            else remaining_text
        )
        result["removed_words"][text_index] = sum(
            end - start for start, end in removed_ranges
        )
        result["passages"][text_index] = list(itertools.chain(*groups))
    return result


def _with_passages_removed(docs: DataFrame, repeats: SubstringDedupConfig) -> DataFrame:
    documents = with_surrogate_key(docs)
    texts = documents.select("key", "text")
    seeds = materialize(
        map_text_chunks(texts, partial(_extract_seeds, repeats), _SEED_SCHEMA)
    )
    texts_with_chains = bloom_filter_join(
        texts, _build_chains_with_excerpts(documents, seeds, repeats), "key"
    )
    aligned = materialize(
        map_text_chunks(
            texts_with_chains, partial(_align_documents, repeats), _ALIGNED_SCHEMA
        )
    )
    duplicates = aligned.drop("uncut").join(
        _find_repeated_phrases(documents, seeds, aligned, repeats), "key", "left"
    )
    joined = bloom_filter_join(
        documents.select("key", "row"), duplicates, "key", "left"
    )
    text = F.when(F.col("passages").isNotNull(), F.make_valid_utf8("row.text"))
    schema = f"text STRING, removed_words BIGINT, passages {_PASSAGES_TYPE}"
    return joined.select(
        "row",
        apply_text_udf(
            partial(_remove_passages, repeats), schema, text, "passages", "phrases"
        ).alias("cut"),
    )


def find_repeated_passages(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``removed_words``, deduplicated ``text`` and removed ``passages``.

    A passage is kept in the first document that contains it and removed, with its trailing whitespace, from all later
    ones. Adjacent passages from different source documents count as one. Repetition within a single document is not
    removed. Words are delimited by ASCII whitespace and compared exactly; ``start`` and ``end`` are zero-based word
    offsets, with ``end`` exclusive.

    Texts with no duplicate passages, including null texts, are returned unchanged. A full copy, such as a duplicate
    row, becomes an empty string if it meets the minimum passage length.
    """
    return _with_passages_removed(docs.select("doc_id", "text"), repeats).select(
        "row.doc_id",
        "cut.removed_words",
        F.coalesce("cut.text", "row.text").alias("text"),
        "cut.passages",
    )


def remove_repeated_passages(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Deduplicate text as in ``find_repeated_passages``, keeping all columns and dropping fully removed documents."""
    remaining_docs = _with_passages_removed(docs, repeats).filter(
        ~F.col("cut.text").eqNullSafe("")
    )
    return remaining_docs.select(
        F.col("row").withField("text", F.coalesce("cut.text", "row.text")).alias("row")
    ).select("row.*")
