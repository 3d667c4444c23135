"""DuckDB reference queries for the corpus results, limited to the columns expressible in SQL."""

_WORDS_TEMPLATE = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WORDS_TEMPLATE.format(_LOWERCASE_TEMPLATE.format("text"))} AS words FROM documents),
starts AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 1, 2))) AS place
    FROM worded WHERE len(words) > 0
),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', words[place], words[place + 1], words[place + 2]) AS shingle
    FROM starts
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.size + y.size - common)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

EDITED_TEXTS = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
paired AS (
    SELECT doc_id, text, length(text) AS n_chars, length(text) // 3 AS third,
           coalesce(lead(text) OVER descending, first_value(text) OVER descending) AS following
    FROM texts WINDOW descending AS (ORDER BY doc_id DESC)
)
SELECT doc_id, n_chars,
       sha256(left(text, n_chars - third) || left(following, third)) AS edited_sha256
FROM paired
"""

MATCHING_URL_RULES = f"""
WITH rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')
),
addresses AS (
    SELECT page_id,
           {_LOWERCASE_TEMPLATE.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""

# Water-filling allocation: sources saturate in ascending order of cap / weight. The final level
# (words per unit of weight) is the maximum over every possible number of saturated sources.
SOURCE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS_TEMPLATE.format("text")}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(weight * (SELECT max(level) FROM levels), 3 * source_size)::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
