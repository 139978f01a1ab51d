SELECT trim(dataset) AS dataset, trim(column_name) AS column_name, trim(data_type) AS data_type,
       CASE WHEN source_id IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter(list_transform(regexp_split_to_array(source_id, '[/,]'), lambda x: trim(x)), lambda x: x <> '')
       END AS source_ids,
       TRY_CAST(trim(reliability_tier) AS INTEGER) AS reliability_tier,
       coalesce(lower(trim(reliability_tier)) = 'varies', FALSE) AS tier_varies,
       upper(trim(verification_status)) AS verification_status
FROM (
    SELECT DISTINCT * FROM data_dictionary
    WHERE NOT (dataset IS NULL AND column_name IS NULL AND data_type IS NULL AND description IS NULL
               AND source_id IS NULL AND reliability_tier IS NULL AND example_value IS NULL
               AND transformation_notes IS NULL AND verification_status IS NULL)
) AS sheet
