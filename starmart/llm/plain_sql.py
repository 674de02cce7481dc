"""Brute-force DuckDB reference SQL for validating the exact queries on small tables."""

NEAREST_EMBEDDINGS = """
WITH quantised AS (
    SELECT row_number() OVER () AS row, vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.row, q.vec_id AS query_id, c.vec_id,
        list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY row ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS three
    FROM placed WINDOW own AS (PARTITION BY row ORDER BY place)
), repeated AS (
    SELECT row, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row, three) > 1
), covered AS (
    SELECT row, count(DISTINCT place) AS n_covered
    FROM (SELECT row, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY row
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        coalesce(list_sum([length(w) FOR w IN words]), 0)::BIGINT AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        list_sum([length(l) FOR l IN lines]) - list_sum([length(l) FOR l IN list_distinct(lines)])
            AS dup_line_chars,
        len([w FOR w IN words IF regexp_matches(w, '\pL')]) AS n_letter_words,
        len([w FOR w IN words IF regexp_full_match(w, '\P{Ll}*\p{Lu}\P{Ll}*')]) AS n_capital_words,
        len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')]) AS n_ellipsis_lines
    FROM split LEFT JOIN covered USING (row)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 3 * n_words AND 12 * n_words
        AND 100 * n_symbols <= 10 * n_words
        AND 100 * n_letter_words >= 80 * n_words
        AND 100 * n_capital_words <= 30 * n_words
        AND 100 * dup_line_chars <= 30 * word_chars
        AND 100 * n_ellipsis_lines <= 30 * n_lines AS kept
FROM measured
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row, unnest([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(1, len(words) - 4))
    ]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT row, count(*) AS size FROM shingles GROUP BY row
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.row AS a, y.row AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.row = a JOIN sizes y ON y.row = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)
), reached(row, doc_id) AS (
    SELECT row, doc_id FROM split
    UNION
    SELECT b, doc_id FROM reached JOIN links ON a = row
)
SELECT split.doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM split
LEFT JOIN sizes USING (row)
JOIN (SELECT row, min(doc_id) AS component_id FROM reached GROUP BY row) USING (row)
"""
