WITH RECURSIVE indies AS (
    FROM apps a WHERE NOT EXISTS (FROM big_tech_names WHERE CASE WHEN contains(lower(a.developer), brand)
        THEN regexp_matches(lower(a.developer), '(^|[^\pL\pN_])' || regexp_escape(brand) || '($|[^\pL\pN_])') END)
), members AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS size
    FROM (SELECT DISTINCT keyword, app_id FROM discovery_signals JOIN indies USING (app_id)
          WHERE source = 'search' AND keyword IS NOT NULL)
), links AS (
    SELECT a.keyword AS a, b.keyword AS b FROM members a JOIN members b USING (app_id)
    GROUP BY a.keyword, b.keyword, a.size, b.size HAVING 10 * count(*) >= a.size + b.size - count(*)
), reached(keyword, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT b, origin FROM reached JOIN links ON a = keyword
), niches AS (
    SELECT keyword, min(origin) AS niche, count(*) OVER (PARTITION BY min(origin)) AS keyword_count
    FROM reached GROUP BY keyword
), stats AS (
    SELECT niche, keyword_count, count(*) AS app_count, median(min_installs::DOUBLE) AS median_installs,
           avg(nullif(score, 'NaN'::DOUBLE)) AS avg_score,
           if(sum(min_installs) > 0, list_sum(max(min_installs, 3)) / sum(min_installs), 0) AS cr3_share
    FROM (SELECT DISTINCT niche, keyword_count, app_id FROM niches JOIN members USING (keyword))
    JOIN indies USING (app_id) GROUP BY ALL HAVING app_count >= 20
), parts AS (
    SELECT niche, unnest([-0.35, 0.30, -0.20, -0.15])::DOUBLE AS weight,
           unnest([log10(app_count), log10(if(median_installs < 1, 1, median_installs)), cr3_share, avg_score]) AS x
    FROM stats
), scaled AS (
    SELECT niche, weight, if(max(x) OVER w = min(x) OVER w, 0 * x,
                             (x - min(x) OVER w) / (max(x) OVER w - min(x) OVER w)) AS share
    FROM parts WINDOW w AS (PARTITION BY weight)
)
SELECT * FROM stats JOIN (
    SELECT niche, if(count(share) = 4, 100 * sum(abs(weight) * if(weight < 0, 1 - share, share)), NULL)
               AS opportunity_score
    FROM scaled GROUP BY niche
) USING (niche)
