WITH titled AS (
    SELECT * FROM _flagged
    WHERE snapshot = 'archive' AND title IS NOT NULL
      AND genre IN ('Tools', 'Productivity', 'Finance', 'Health & Fitness', 'Photography', 'Shopping')
), proven AS (
    SELECT genre, title FROM titled WHERE NOT substring_match AND free AND min_installs >= 1000000 AND score >= 4.2
), titles AS (
    FROM proven
    UNION ALL
    SELECT genre, title FROM titled
    WHERE min_installs >= 500000 AND score >= 4 AND genre NOT IN (SELECT genre FROM proven)
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, word)::INTEGER AS rank, word,
       count(*) AS word_count
FROM (SELECT genre, unnest(regexp_extract_all(lower(title), '[a-z]+')) AS word FROM titles)
WHERE length(word) > 3 AND word NOT IN ('best', 'easy', 'free', 'from', 'lite', 'with', 'your')
GROUP BY genre, word QUALIFY rank <= 12
