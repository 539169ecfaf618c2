import hashlib
import math
import random
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    longer_than_a_chunk,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.rows import make_df, values
from tillbridge.llm import pieces, queries
from tillbridge.llm.piece_model import parse_model
from tillbridge.llm.prefix_table import PrefixEncoder
from tillbridge.llm.texts import get_code_point_buffers
from tillbridge.llm.tokenizer import get_tokenizer_path

FRAGMENTS = [
    *" \n\r\t.,-=*_▁\xa0é×ßΣж中🙂s1�",
    "  ",
    "    ",
    "The",
    "ing",
    "tion",
    "при",
    "<s>",
    "<0x41>",
    "....",
]

# UNK, BOS and EOS IDs, byte-fallback tokens for a space and for multi-byte characters, and space-only pieces.
EDGE_CASE_IDS = [0, 1, 2, 35, 198, 172, 231, 187, 176, 259, 28705]


def model_file():
    return get_tokenizer_path("piece_bpe_32k.model")


@cache
def library():
    return sentencepiece.SentencePieceProcessor(model_file=model_file())


@cache
def codec():
    return pieces.SentencePieceCodec(parse_model(Path(model_file()).read_bytes()))


def reference_bpe_merge(text, ranks):
    symbols = list(text)
    while len(symbols) > 1:
        rank, position = min(
            (ranks.get(a + b, math.inf), position)
            for position, (a, b) in enumerate(pairwise(symbols))
        )
        if rank == math.inf:
            break
        symbols[position : position + 2] = [symbols[position] + symbols[position + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_bpe_with_tied_unordered_and_unreachable_tokens(
    seed,
):
    rng = random.Random(seed)
    tokens = sorted(
        {
            *"abc",
            *("".join(rng.choices("aabc", k=rng.randint(2, 5))) for _ in range(60)),
        }
    )
    token_to_id = {text: token_id for token_id, text in enumerate(tokens, 1)}
    ranks = {text: rng.randrange(9) for text in tokens}
    texts = [
        "".join(rng.choices("aaaabbbcc?", k=rng.randint(1, 40))) for _ in range(200)
    ]
    actual_ids, _ = PrefixEncoder(token_to_id, ranks, 0).encode(
        *get_code_point_buffers(pa.array(texts))
    )
    assert actual_ids.tolist() == [
        token_to_id.get(symbol, 0)
        for text in texts
        for symbol in reference_bpe_merge(text, ranks)
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(texts):
    assert codec().encode(pa.array(texts)).to_pylist() == library().encode(texts)


def test_encode_matches_sentencepiece_for_all_pieces_and_random_concatenations():
    rng = random.Random(1)
    vocabulary = library().id_to_piece(list(range(len(library()))))
    texts = [
        *vocabulary,
        *("".join(rng.choices(vocabulary, k=6)) for _ in range(20_000)),
        *EDGE_CASE_TEXTS[1:],
    ]
    assert codec().encode(pa.array(texts)).to_pylist() == library().encode(texts)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(EDGE_CASE_IDS) | st.integers(0, 31_999), min_size=1))
def test_decode_matches_sentencepiece_for_arbitrary_ids(ids):
    assert codec().decode(pa.array([[], ids, ids])).to_pylist() == [
        "",
        *[library().decode(ids)] * 2,
    ]


def test_encodes_and_decodes_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (200, longer_than_a_chunk()), (201, "ab" * 100_000)]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "1 AS ids", "2 AS decoded"
    )
    expected_ids = [
        (doc_id, tuple(library().encode(text or ""))) for doc_id, text in rows
    ]
    encoded_df = pieces.encode_documents(docs, model_file())
    assert Counter(
        (doc_id, tuple(ids)) for doc_id, ids in encoded_df.collect()
    ) == Counter(expected_ids)
    expected_texts = Counter(
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows
    )
    assert (
        Counter(values(pieces.decode_documents(encoded_df, model_file())))
        == expected_texts
    )
    assert (
        Counter(values(pieces.round_trip(docs, model_file()), "doc_id", "decoded"))
        == expected_texts
    )
    assert pieces.round_trip(make_documents_df(spark, []), model_file()).isEmpty()


def test_decode_handles_null_control_and_invalid_ids(spark):
    (token_id,) = library().encode("The")
    rows = [
        (1, None),
        (2, [1, token_id, 2]),
        (3, [token_id, None, -1, 2**40]),
        (4, [198, token_id]),
    ]
    decoded_df = pieces.decode_documents(
        make_df(spark, "doc_id BIGINT, ids ARRAY<BIGINT>", rows), model_file()
    )
    assert values(decoded_df) == [
        (1, ""),
        (2, "The"),
        (3, "The ⁇  ⁇  ⁇ "),
        (4, "� The"),
    ]


def test_sample_corpus_digests_match_sentencepiece(spark, data_dir):
    def compute_digests(doc_id, text):
        ids = library().encode(text or "")
        hash_inputs = ",".join(map(str, ids)), library().decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    rows = values(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert values(queries.piece_round_trip(spark, data_dir)) == [
        compute_digests(*row) for row in rows
    ]


def test_rejects_unsupported_models():
    model_bytes = Path(model_file()).read_bytes()
    with pytest.raises(ValueError, match="normalises"):
        parse_model(
            model_bytes.replace(
                b"identity\x12\x00\x18\x01\x20\x00", b"identity\x12\x00\x18\x01\x20\x01"
            )
        )
    with pytest.raises(ValueError, match="no SentencePiece model"):
        parse_model(b'{"version": "1.0"}')
