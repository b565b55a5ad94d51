"""Reference DuckDB SQL that computes the expected results of some queries for testing."""

_WORDS = r"""
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS ({_WORDS}),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 1], ' ') FOR n IN range(1, greatest(len(words), 2))])
               AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

MIXED_CORPUS = """
WITH sizes AS (
    SELECT source, sum(greatest(length(text), 1))::DOUBLE AS size FROM documents GROUP BY ALL),
rates AS (
    SELECT source, sqrt(size) / sum(sqrt(size)) OVER () * sum(size) OVER () / size AS rate
    FROM sizes),
steps AS (
    SELECT source, k,
           sum(exp(k * ln(rate) - rate - lgamma(k + 1)))
               OVER (PARTITION BY source ORDER BY k) AS below
    FROM (SELECT *, unnest(range((2 * rate + 50)::BIGINT)) AS k FROM rates))
SELECT documents.*, k::INTEGER AS copy,
       (('0x' || md5('0:' || doc_id || ':' || k)[:13])::BIGINT::DOUBLE + 0.5) / 2 ** 52
           AS shuffle_key
FROM documents JOIN steps ON steps.source IS NOT DISTINCT FROM documents.source
WHERE below < (('0x' || md5('0:' || doc_id)[:13])::BIGINT::DOUBLE + 0.5) / 2 ** 52
"""

BACKOFF_SCORES = f"""
WITH texts AS ({_WORDS}),
placed AS (SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS place FROM texts),
trigrams AS (
    SELECT *, lag(w) OVER text AS v, lag(w, 2) OVER text AS u
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
counted AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
           count(w) OVER (PARTITION BY w) - count(w) OVER (PARTITION BY doc_id, w) AS c1,
           count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY doc_id, v, w) AS c2,
           count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY doc_id, u, v, w) AS c3
    FROM trigrams),
scored AS (
    SELECT doc_id, c1, [c1, c2, c3][least(place, 3)] AS longest,
           log10(CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text
                      WHEN c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER text
                      ELSE pow(0.4, least(place, 3) - 1) * greatest(c1, 0.4) / greatest(c0, 1)
                 END) AS score
    FROM counted WINDOW text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(score) AS n_words, count(*) FILTER (c1 = 0) AS n_unknown,
       count(*) FILTER (longest = 0) AS n_backed_off, coalesce(sum(score), 0) AS log10_score,
       pow(10, -avg(score)) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
