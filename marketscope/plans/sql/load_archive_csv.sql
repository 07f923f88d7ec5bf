WITH split AS (
    SELECT record_id, regexp_replace(csv_text, '\r?\n$', '') || ',' AS text,
           regexp_full_match(text, '(("([^"]|"")*"|[^",\r\n]*),){28}') AS complete,
           [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(text, '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM archive_records
), judged AS (
    SELECT record_id,
           CASE WHEN fields[1] = 'appId' THEN 'header' WHEN complete AND fields[1] IS NOT NULL THEN 'loaded'
                ELSE 'rejected' END AS outcome,
           if(outcome = 'loaded', fields, NULL) AS f
    FROM split
), numbered AS (
    SELECT *, [if(regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(field AS DOUBLE)),
                  try_cast(field AS DOUBLE), NULL) FOR field IN f] AS n
    FROM judged
)
SELECT record_id, outcome,
       f[1] AS app_id,
       f[2] AS title,
       f[3] AS developer,
       f[4] AS developer_id,
       f[5] AS genre,
       f[6] AS genre_id,
       if(f IS NULL, NULL, coalesce(lower(f[7]) IN ('true', '1', 'yes'), false)) AS free,
       if(f IS NULL, NULL, coalesce(lower(f[8]) IN ('true', '1', 'yes'), false)) AS offers_iap,
       if(f IS NULL, NULL, coalesce(lower(f[9]) IN ('true', '1', 'yes'), false)) AS ad_supported,
       if(f IS NULL, NULL, coalesce(lower(f[10]) IN ('true', '1', 'yes'), false)) AS contains_ads,
       n[11] AS price,
       n[12] AS minprice,
       n[13] AS maxprice,
       n[14] AS score,
       if(n[15] = floor(n[15]), try_cast(f[15] AS BIGINT), NULL) AS min_installs,
       if(n[16] = floor(n[16]), try_cast(f[16] AS BIGINT), NULL) AS ratings,
       if(n[17] = floor(n[17]), try_cast(f[17] AS BIGINT), NULL) AS reviews,
       if(n[18] = floor(n[18]), try_cast(f[18] AS BIGINT), NULL) AS histogram1,
       if(n[19] = floor(n[19]), try_cast(f[19] AS BIGINT), NULL) AS histogram2,
       if(n[20] = floor(n[20]), try_cast(f[20] AS BIGINT), NULL) AS histogram3,
       if(n[21] = floor(n[21]), try_cast(f[21] AS BIGINT), NULL) AS histogram4,
       if(n[22] = floor(n[22]), try_cast(f[22] AS BIGINT), NULL) AS histogram5,
       if(n[23] = floor(n[23]), try_cast(f[23] AS INTEGER), NULL) AS len_screenshots,
       if(n[24] = floor(n[24]), try_cast(f[24] AS INTEGER), NULL) AS released_year,
       f[25] AS released_month,
       if(n[26] = floor(n[26]), try_cast(f[26] AS INTEGER), NULL) AS released_day,
       f[27] AS date_released,
       if(regexp_full_match(f[28], '\d{4}-\d\d-\d\d') AND f[28] NOT LIKE '0000%', try_cast(f[28] AS DATE), NULL)
           AS date_updated
FROM numbered
