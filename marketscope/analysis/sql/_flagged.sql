-- The catalog with both big-tech verdicts. is_indie follows the whole-word rule.
SELECT *, NOT word_match AND (snapshot = 'live' OR developer IS NOT NULL) AS is_indie
FROM (
    SELECT c.*,
           EXISTS (FROM big_tech_names WHERE contains(lower(c.developer), brand)) AS substring_match,
           EXISTS (FROM big_tech_names WHERE CASE WHEN contains(lower(c.developer), brand) THEN regexp_matches(
               lower(c.developer), '(^|[^\pL\pN_])' || regexp_escape(brand) || '($|[^\pL\pN_])') END) AS word_match
    FROM _catalog c
)
