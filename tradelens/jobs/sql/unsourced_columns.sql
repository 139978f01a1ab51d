SELECT DISTINCT dataset, column_name, source_token
FROM ({{lineage}}) AS l
WHERE source_token IS NOT NULL AND source_token <> 'DERIVED' AND NOT registered
