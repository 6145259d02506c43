"""Brute-force DuckDB implementations of the corpus jobs that can be expressed in plain SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

# Five-word shingles over the ``words`` of each row in ``docs``. A shorter row yields one shingle of all its words.
_SHINGLES_SQL = """
    SELECT row, place, string_agg(word, ' ') OVER ahead AS five
    FROM (SELECT row, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 5, 0)
"""

CHECK_QUALITY_RULES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
    FROM documents
), windows AS ({_SHINGLES_SQL}), repeats AS (
    SELECT row, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, five) > 1), range(5) AS steps(step)
    GROUP BY row
), measured AS (
    SELECT doc_id, source, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM docs LEFT JOIN repeats USING (row)
), flagged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        list_filter([
            if(n_words < 10, 'too_short', NULL),
            if(100 * n_repeat_words > 20 * n_words, 'repetitive', NULL),
            if(n_symbols > 0.25 * n_words, 'many_symbols', NULL),
            if(n_dup_lines > 0.05 * n_words, 'duplicate_lines', NULL),
            if(word_chars NOT BETWEEN 2 * n_words AND 20 * n_words, 'odd_word_length', NULL)
        ], lambda rule: rule IS NOT NULL) AS failed_rules
    FROM measured
), hosts AS (
    SELECT source, count(*) AS n_docs, count_if(len(failed_rules) > 0) AS n_failed
    FROM flagged WHERE source IS NOT NULL GROUP BY source
), moments AS (
    SELECT avg(n_failed / n_docs) AS mean, var_samp(n_failed / n_docs) AS variance, avg(1 / n_docs) AS by_chance
    FROM hosts
), prior AS (
    SELECT mean * (1 - mean) AS spread, variance - spread * by_chance AS between_hosts,
        if(variance IS NULL, 0.5, mean) AS prior_rate,
        CASE WHEN variance IS NULL THEN 2 WHEN between_hosts <= 0 THEN 10000
            ELSE least(greatest(spread * (1 - by_chance) / between_hosts - 1, 2), 10000) END AS strength
    FROM moments
), verdicts AS (
    SELECT source, (n_failed + prior_rate * strength) / (n_docs + strength) AS host_rate,
        CASE WHEN host_rate > 0.7 THEN 'blocked' WHEN host_rate > 0.35 THEN 'suspect' ELSE 'trusted' END AS host_verdict
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND CASE host_verdict WHEN 'blocked' THEN false WHEN 'suspect' THEN len(failed_rules) = 0
        ELSE true END AS kept,
    failed_rules, host_rate, host_verdict
FROM flagged LEFT JOIN verdicts USING (source)
"""

GROUP_NEAR_DUPLICATES = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}
        ) AS words
    FROM documents WHERE doc_id IS NOT NULL
), shingles AS MATERIALIZED (
    SELECT DISTINCT row, five AS shingle FROM ({_SHINGLES_SQL})
), sets AS (
    SELECT row, doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (row) GROUP BY row, doc_id
), held AS (
    FROM sets JOIN shingles USING (row)
), links AS MATERIALIZED (
    SELECT one.doc_id AS doc_id, other.doc_id AS partner
    FROM held AS one JOIN held AS other ON one.shingle = other.shingle AND one.row <> other.row
    GROUP BY one.row, other.row, one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept, n_rows
FROM (SELECT doc_id, max(size) AS n_shingles, count(*) AS n_rows FROM sets GROUP BY doc_id)
JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

MINE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, run AS words, count(*) AS f
    FROM (SELECT lang, unnest([words[first : first + size - 1] FOR first IN range(1, len(words) - size + 2)]) AS run
          FROM pieces, range(1, 4) AS sizes(size))
    GROUP BY ALL
), candidates AS MATERIALIZED (
    FROM counts WHERE len(words) > 1 AND f >= 10
), cuts AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), inside AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(candidates.words) = 3
), kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM cuts WHERE NOT EXISTS (
        FROM inside WHERE inside.lang = cuts.lang AND inside.words = cuts.words AND 100 * f >= 50 * a)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
