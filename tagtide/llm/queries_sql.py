"""Brute-force DuckDB reference queries for the exactly computed columns of the corpus reports."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = f"translate({_TEXT}, '{_UPPER}', '{_LOWER}')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_SHINGLES = """
    list_distinct([
        concat_ws(' ', five[1], five[2], five[3], five[4], five[5])
        FOR five IN list_zip(words, words[2:], words[3:], words[4:], words[5:])
    ][: greatest(len(words) - 4, 1)])
"""

UNIGRAM_SCORES = f"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, doc_id, text,
               coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out
        FROM documents),
    tokens AS (
        SELECT row_id, doc_id, held_out,
               unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}), '')) AS token
        FROM docs),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY row_id, doc_id, held_out, n
"""

EXACT_DUPLICATES = f"""
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
           sha256({_TEXT}) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY {_TEXT})
"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, {_SHINGLES} AS shingles
        FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents)),
    uses AS (SELECT DISTINCT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id AS src, b.doc_id AS dst FROM uses a JOIN uses b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n
        HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sets
        UNION SELECT doc_id, dst FROM reached JOIN links ON src = other),
    components AS (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN components USING (doc_id)
"""

REPEATED_PASSAGES = f"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, doc_id,
               regexp_extract_all({_TEXT}, {_WORD_PATTERN}) AS words
        FROM documents),
    places AS (
        SELECT row_id, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
    windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS w
        FROM places
        WINDOW ahead AS (
            PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
    marked AS (
        SELECT *, coalesce(w IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY w), false)
                  AS is_repeat
        FROM windows),
    covered AS (
        SELECT row_id, place, word,
               bool_or(is_repeat) OVER (PARTITION BY row_id ORDER BY place ROWS 12 PRECEDING)
                   AS goes
        FROM marked)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), ''))
               AS kept_sha256
    FROM docs LEFT JOIN covered USING (row_id) GROUP BY row_id, doc_id
"""

_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all(lower({_TEXT}), '[\p{{L}}\p{{M}}\p{{N}}]+')"
)

BENCHMARK_CONTAMINATION = f"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, doc_id, words, {_SHINGLES} AS shingles
        FROM (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents)),
    items AS MATERIALIZED (
        SELECT row_number() OVER () AS item, item_id, words, {_SHINGLES} AS shingles
        FROM (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS words FROM benchmark)),
    found AS (
        SELECT row_id, item_id, count(*) / n AS share
        FROM (SELECT row_id, unnest(shingles) AS shingle FROM docs)
        JOIN (SELECT item, item_id, len(shingles) AS n, unnest(shingles) AS shingle FROM items)
        USING (shingle)
        GROUP BY row_id, item, item_id, n HAVING share >= 0.75
        UNION ALL
        SELECT row_id, item_id, 1
        FROM (SELECT row_id, ' ' || array_to_string(words, ' ') || ' ' AS said FROM docs)
        JOIN (SELECT item_id, ' ' || array_to_string(words, ' ') || ' ' AS phrase
              FROM items WHERE len(words) BETWEEN 1 AND 4)
        ON contains(said, phrase))
    SELECT doc_id, count(share) > 0 AS contaminated, count(DISTINCT item_id) AS n_items,
           coalesce(max(share), 0) AS containment,
           coalesce(array_to_string(list_sort(list_distinct(list(item_id))), ','), '') AS items
    FROM docs LEFT JOIN found USING (row_id) GROUP BY row_id, doc_id
"""
