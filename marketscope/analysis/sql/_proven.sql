-- Free, popular and well rated independent apps in the simple genres.
SELECT *, log10(min_installs + 1) * score AS clone_appeal,
       CASE WHEN genre IN ('Tools', 'Utilities', 'Personalization', 'Weather') THEN 'LOW'
            WHEN genre IN ('Productivity', 'Finance', 'Photography', 'Health & Fitness') THEN 'MEDIUM'
            WHEN genre IN ('Lifestyle', 'Shopping', 'Travel & Local', 'Food & Drink') THEN 'HIGH' END AS effort
FROM _screenable WHERE free AND min_installs >= 1000000 AND score >= 4.2 AND effort IS NOT NULL
