"""Reference queries that define each job's expected output, in DuckDB SQL.

They favour clarity over performance, and the tests compare the jobs' results against them.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

URL_VERDICTS_SQL = f"""
WITH addressed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(action, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), keywords AS (
    SELECT unnest(['ads', 'adult', 'bets', 'casino', 'pills', 'poker', 'porn', 'spam', 'xxx']) word
), matched AS (
    SELECT *,
        (SELECT domain || prefix FROM sites
         WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
         ORDER BY length(domain || prefix) DESC LIMIT 1) AS rule,
        (SELECT '*^' || word || '^*' FROM keywords
         WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
         ORDER BY length(word) DESC, word LIMIT 1) AS keyword
    FROM addressed
)
SELECT page_id, host, path, rule,
    coalesce(action, if(keyword IS NULL, 'allow', 'block')) AS verdict,
    if(rule IS NULL, keyword, NULL) AS keyword_rule
FROM matched LEFT JOIN sites ON rule = domain || prefix
"""

QUALITY_VERDICTS_SQL = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM phrases QUALIFY count(phrase) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY 1
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
        len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
        len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•] ')]) AS n_bullets,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…) *$')]) AS n_cut_off
    FROM split LEFT JOIN covered USING (row_no)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
        + 4 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
        + 8 * (4 * n_symbols > n_words)::BIGINT
        + 16 * (2 * n_dup_lines > n_lines)::BIGINT
        + 32 * (2 * n_capitals > n_letters)::BIGINT
        + 64 * (10 * n_letters < 6 * word_chars)::BIGINT
        + 128 * (10 * n_bullets > 9 * n_lines)::BIGINT
        + 256 * (10 * n_cut_off > 3 * n_lines)::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failure_bits = 0 AS kept, failure_bits, 2 AS policy_version
FROM ledger
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), {_WORD_PATTERN}) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        if(len(words) < 2, words, list_distinct(
            [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)])) AS shingles
    FROM split
), members AS (SELECT row_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM members a JOIN members b USING (shingle)
    GROUP BY a.row_no, b.row_no, source, target, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
    SELECT source, target FROM links
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON other = source
)
SELECT doc_id, len(shingles) AS n_shingles, coalesce(lowest, doc_id) AS component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets LEFT JOIN (SELECT doc_id, min(other) AS lowest FROM reachable GROUP BY 1) USING (doc_id)
"""

DEDUPLICATED_LINES_SQL = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) parts
    FROM documents
), lines AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS key
    FROM (SELECT row_no, doc_id, unnest(parts) line, generate_subscripts(parts, 1) place FROM split)
), repeated AS (
    SELECT key, true AS dropped FROM lines WHERE key != ''
    GROUP BY key HAVING count(DISTINCT [doc_id]) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), ''))
        AS kept_sha256
FROM lines LEFT JOIN repeated USING (key)
GROUP BY row_no, doc_id
"""

# Select the embeddings whose components are all finite, and quantize them (scale, then floor).
_QUANTIZED_VECTORS_SQL = """
    SELECT *, list_transform(embedding, lambda x: floor({scale} * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

HARD_NEGATIVES_SQL = f"""
WITH vectors AS ({_QUANTIZED_VECTORS_SQL.format(scale=256)}), scored AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_alike,
           list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM vectors a JOIN vectors b ON a.vec_id != b.vec_id
    WHERE a.vec_id % 50 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score,
           row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id)::INT positive_rank
    FROM scored WHERE is_alike QUALIFY positive_rank <= 5
)
SELECT anchor_id, positive_id, (row_number() OVER best_first)::INT AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score, positive_rank
FROM positives JOIN scored USING (anchor_id)
WHERE NOT is_alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
WINDOW best_first AS (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 3
"""

HIGHEST_INNER_PRODUCTS_SQL = f"""
WITH vectors AS ({_QUANTIZED_VECTORS_SQL.format(scale=64)}), scored AS (
    SELECT a.vec_id AS query_id, b.vec_id, list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM vectors a JOIN vectors b ON a.vec_id != b.vec_id
    WHERE a.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""
