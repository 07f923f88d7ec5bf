WITH keywords AS (
    SELECT keyword, count(*) AS signal_count, median(min_installs::DOUBLE) AS median_installs, avg(score) AS avg_score,
           row_number() OVER (ORDER BY count(*) DESC, keyword) <= 20 AS in_top_20,
           asinh(median_installs) - 12.2 AS demand, avg_score - 4 AS quality, log10(signal_count) - 1.7 AS crowding
    FROM discovery_signals JOIN _live USING (app_id) WHERE keyword IS NOT NULL GROUP BY keyword HAVING count(*) >= 5
)
SELECT * EXCLUDE (demand, quality, crowding),
       0.5 + (demand / (abs(demand) + 4.6) + quality / (abs(quality) + 0.5) - crowding / (abs(crowding) + 1)) / 6
           AS quality_score
FROM keywords
