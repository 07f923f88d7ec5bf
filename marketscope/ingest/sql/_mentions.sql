-- Every mention of a keyword in a market's list, with its place there.
WITH varied AS (
    SELECT country, unnest(words) AS word, generate_subscripts(words, 1) AS variant
    FROM (SELECT country, coalesce(modifiers, ['free']) AS words FROM markets)
)
SELECT m.country, term AS keyword, kind, [if(kind = 'common', 1, 2), term_id, 0] AS slot
FROM markets m JOIN crawl_terms t ON kind = 'common' OR (kind = 'local' AND t.country = m.country)
UNION ALL
SELECT v.country, term || ' ' || word, kind, [3, term_id, variant]
FROM varied v JOIN crawl_terms ON kind = 'core' AND word IS NOT NULL
