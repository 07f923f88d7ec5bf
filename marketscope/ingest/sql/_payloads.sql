-- Each landed detail fetch once. doc is null unless the fetch is good.
SELECT DISTINCT ON (fetch_id) *,
       CASE WHEN error IS NULL AND json_valid(payload)
            AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
FROM detail_payloads
