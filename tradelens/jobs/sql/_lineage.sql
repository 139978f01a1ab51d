WITH d AS ({{dictionary}}),
tokens AS (
    SELECT dataset, column_name, unnest(source_ids) AS source_token FROM d WHERE len(source_ids) > 0
    UNION ALL
    SELECT dataset, column_name, NULL FROM d WHERE len(source_ids) = 0
)
SELECT t.dataset, t.column_name, t.source_token, r.source_id IS NOT NULL AS registered, r.publisher,
       r.reliability_tier AS registry_tier
FROM tokens AS t LEFT JOIN source_registry AS r ON r.source_id = t.source_token
