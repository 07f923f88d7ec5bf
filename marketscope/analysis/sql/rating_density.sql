WITH scores AS (
    SELECT genre, score AS given, count(*) OVER g AS score_count,
           stddev_samp(score) OVER g * pow(count(*) OVER g, -0.2) AS bandwidth
    FROM _live JOIN _live_genres USING (genre) WHERE size_rank <= 8 AND score IS NOT NULL
    WINDOW g AS (PARTITION BY genre) QUALIFY count(DISTINCT score) OVER g > 1
), curves AS (
    SELECT genre, point::INTEGER AS point, 1 + point / 20 AS score, score_count, bandwidth,
           avg(exp(-pow((1 + point / 20 - given) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM (SELECT *, unnest(range(81)) AS point FROM scores) GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves
