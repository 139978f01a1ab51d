SELECT t AS year, i AS exporter_code, j AS importer_code, k AS product_code,
       CAST(row_number() OVER flow AS INTEGER) AS version_no, v AS value_k_usd, q AS quantity_t, src_file,
       loaded_at AS valid_from, lead(loaded_at) OVER flow AS valid_to
FROM (SELECT DISTINCT t, i, j, k, v, q, src_file, loaded_at FROM trade_flows)
WINDOW flow AS (PARTITION BY t, i, j, k
                ORDER BY loaded_at NULLS FIRST, src_file NULLS FIRST, v NULLS FIRST, q NULLS FIRST)
