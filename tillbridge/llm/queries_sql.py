"""DuckDB SQL equivalents of the corpus queries over the same tables, for the parts expressible in SQL."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _phrase_expr(n_words: int) -> str:
    """Build the SQL for the word n-gram starting at the current row, which is null if too few words remain."""
    return " || ' ' || ".join(
        f"lead(word, {offset}) OVER onward" for offset in range(n_words)
    )


# Covers only the counts and base rules of ``quality_verdicts``.
BASE_QUALITY_COUNTS = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
phrases AS (
    SELECT doc_id, start, {_phrase_expr(8)} AS phrase FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY start)),
windows AS (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) AS times FROM phrases),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM windows WHERE times > 1) GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM lowered),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
shingles AS MATERIALIZED (
    SELECT doc_id, {_phrase_expr(3)} AS shingle FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY start)
    UNION SELECT doc_id, array_to_string(words, ' ') FROM texts WHERE len(words) IN (1, 2)),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 85 * (one.n_shingles + other.n_shingles - common)),
reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reachable JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

# Covers only the size columns of ``source_mix``.
SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS_EXPR}) AS size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM documents
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
ranked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER same > 1 AS repeated, first(page_id) OVER same AS original
    FROM payloads WINDOW same AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST))
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN repeated THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN repeated THEN original END AS refers_to
FROM ranked
"""

_TERMS_EXPR = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"""

RANKED_DOCUMENTS = f"""
WITH
postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_TERMS_EXPR}) AS term FROM documents) GROUP BY ALL),
totals AS (SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS terms FROM postings),
norms AS (
    SELECT doc_id, 50 + 50 * sum(tf) * any_value(documents) // any_value(terms) AS m FROM postings, totals GROUP BY 1),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals GROUP BY term),
asked AS (SELECT DISTINCT item_id, term FROM (SELECT item_id, unnest({_TERMS_EXPR}) AS term FROM benchmark)),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
