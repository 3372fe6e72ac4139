"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM hashed
"""

SHARED_LINE_REMOVAL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER holders >= 5
              AND doc_id < max(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

# Covers all columns of the language model scoring output except the model-specific ones.
WORD_FREQUENCY_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
