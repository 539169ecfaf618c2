import unicodedata
from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_TEXTS, words_of
from tillbridge.llm.texts import TextBuffer, chunk_ranges

TEXTS_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS[:10]) | st.text("ab \n\t.\x00é中🙂«", max_size=40),
    min_size=1,
    max_size=6,
)


def group_spans_by_text(buffer, spans):
    strings = buffer.strings(spans).to_pylist()
    return [strings[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_terms_and_lines_match_python_reference(texts):
    def extract_terms(text):
        runs = groupby(
            text or "", lambda character: unicodedata.category(character)[0] in "LMN"
        )
        return ["".join(run) for is_term, run in runs if is_term]

    buffer = TextBuffer(pa.array(["before", *texts], pa.string())[1:])
    assert group_spans_by_text(buffer, buffer.words()) == list(map(words_of, texts))
    assert group_spans_by_text(buffer, buffer.terms()) == list(
        map(extract_terms, texts)
    )
    assert group_spans_by_text(buffer, buffer.lines()) == [
        (text or "").split("\n") for text in texts
    ]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_spans_are_equal(texts):
    buffer = TextBuffer(
        pa.array(
            [*texts, "12345678abcdefghABCDEFGH\n12345678ABCDEFGHabcdefgh", *texts],
            pa.string(),
        )
    )
    lines = buffer.lines()
    strings = buffer.strings(lines).to_pylist()
    hashes = buffer.hashes(lines).tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_chunks_cover_all_rows_and_only_single_row_chunks_exceed_size_limit():
    column = pa.array(["abcd", None, "abc", "x" * 50, "", "abcdefgh", "a"])
    assert [(chunk.start, chunk.stop) for chunk in chunk_ranges(column, 10)] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]
