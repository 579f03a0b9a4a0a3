"""Plain DuckDB versions of the corpus queries expressible in SQL, not optimized for scale."""

from itertools import permutations
from string import ascii_lowercase, ascii_uppercase

_WORDS = rf"""
regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
                   '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark
), texts AS (SELECT doc_id, {_WORDS} AS words FROM documents
), windows AS (
    SELECT item_id, unnest([words[n + 1 : n + 10] FOR n IN range(greatest(len(words) - 9, 1))])
               AS phrase
    FROM items WHERE len(words) > 0
), passages AS (
    SELECT doc_id, unnest([{{'n': n, 'phrase': words[n + 1 : n + size]}}
                           FOR n IN range(len(words) - size + 1)], recursive := true)
    FROM texts, (SELECT DISTINCT len(phrase) AS size FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(n, n + len(phrase))) AS word
    FROM passages JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

LANGUAGE_MODEL_SCORES = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS n
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[^ \t-\r.,;:]+') AS words FROM documents)
), trigrams AS (
    SELECT *, lag(w) OVER text AS v, lag(w, 2) OVER text AS u
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY n)
), counted AS (
    SELECT doc_id, n, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
           count(w) OVER (PARTITION BY w) - count(w) OVER (PARTITION BY w, doc_id) AS c1,
           count(v) OVER (PARTITION BY w, v) - count(v) OVER (PARTITION BY w, v, doc_id) AS c2,
           count(u) OVER (PARTITION BY w, v, u) - count(u) OVER (PARTITION BY w, v, u, doc_id) AS c3
    FROM trigrams
), scored AS (
    SELECT doc_id, least(n, 3) - CASE WHEN c3 > 0 THEN 3 WHEN c2 > 0 THEN 2 ELSE 1 END AS backoffs,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text WHEN c2 > 0 THEN c2 / lag(c1) OVER text
                ELSE (c1 + 1) / (c0 + 1) END AS ratio
    FROM counted WINDOW text AS (PARTITION BY doc_id ORDER BY n)
)
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       coalesce(sum(log10(ratio * pow(0.4, backoffs))), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

FILTER_INTERACTIONS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT part, quality, toxic, list_filter([
        CASE WHEN len(words) < 50 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
    ], lambda letter: letter IS NOT NULL) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), steps AS (
    SELECT *, list_contains(failed, filter_order[step]) AS fails,
           coalesce(list_min([instr(filter_order, letter) FOR letter IN failed]), 6) AS removed_at
    FROM failures, unnest({list(map("".join, permutations("ABCDE")))}) AS o(filter_order),
         range(1, 6) AS s(step)
), counts AS (
    SELECT part, filter_order, step::INT AS step, count(*) FILTER (removed_at > step) AS kept,
           count(*) FILTER (removed_at = step) AS removed,
           count(*) FILTER (fails AND removed_at < step) AS redundant,
           count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
           count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
           count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost
    FROM steps GROUP BY 1, 2, 3
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counts
"""

_TERMS = rf"""
regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
                   '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')
"""

BENCHMARK_SEARCH = f"""
WITH terms AS (SELECT doc_id, unnest({_TERMS}) AS term FROM documents
), corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM terms
), postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms GROUP BY doc_id, term
), scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_docs // n_terms))))::BIGINT
               AS score
    FROM (SELECT item_id, unnest({_TERMS}) AS term FROM benchmark)
    JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
