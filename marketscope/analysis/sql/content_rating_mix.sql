SELECT content_rating, count(*) AS app_count, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM apps WHERE content_rating IS NOT NULL GROUP BY content_rating
