-- Figures per snapshot, scope and genre.
SELECT snapshot, scope, genre, count(*) AS app_count, median(min_installs::DOUBLE) AS median_installs,
       coalesce(sum(min_installs), 0)::BIGINT AS total_installs, avg(score) AS avg_score,
       avg(free::INTEGER) AS free_share, avg(contains_ads::INTEGER) AS ads_share,
       avg(in_app_purchases::INTEGER) AS iap_share, avg(price) FILTER (NOT free) AS avg_paid_price,
       coalesce(list_sum(max(min_installs, 3)) / nullif(total_installs, 0), 0) AS cr3_share,
       if(snapshot = 'archive', count(*) >= 3000,
          row_number() OVER (PARTITION BY snapshot, scope ORDER BY count(*) DESC, genre) <= 15) AS in_matrix
FROM _scoped WHERE genre IS NOT NULL
GROUP BY snapshot, scope, genre
