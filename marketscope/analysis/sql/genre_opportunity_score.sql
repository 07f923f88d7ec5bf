WITH genres AS (
    SELECT genre, app_count, median_installs, avg_score, if(total_installs > 0, cr3_share, 0) AS cr3_share
    FROM _genres WHERE snapshot = 'live' AND scope = 'indie' AND app_count >= 20
), parts AS (
    SELECT genre, unnest([0.35, 0.30, 0.20, 0.15]) AS weight, unnest([false, true, false, false]) AS more_is_better,
           unnest([log10(app_count), log10(if(median_installs < 1, 1, median_installs)), cr3_share, avg_score]) AS value
    FROM genres
), scaled AS (
    SELECT *, if(max(value) OVER w = min(value) OVER w, 0 * value,
                 (value - min(value) OVER w) / (max(value) OVER w - min(value) OVER w)) AS level
    FROM parts WINDOW w AS (PARTITION BY weight)
), scores AS (
    SELECT genre, if(count(level) = 4, 100 * sum(weight * if(more_is_better, level, 1 - level) ORDER BY weight DESC),
           NULL)
                      AS opportunity_score
    FROM scaled GROUP BY genre
)
SELECT row_number() OVER (ORDER BY opportunity_score DESC, genre)::INTEGER AS rank, *
FROM genres JOIN scores USING (genre) QUALIFY rank <= 10
