SELECT t AS year, i AS exporter_code, j AS importer_code, k AS product_code, v AS value_k_usd, q AS quantity_t,
       src_file, loaded_at, versions
FROM (
    SELECT *, row_number() OVER (PARTITION BY t, i, j, k ORDER BY loaded_at DESC, src_file DESC,
                                 (CASE WHEN isnan(v) THEN 1 ELSE 0 END) DESC NULLS LAST, v DESC NULLS LAST,
                                 (CASE WHEN isnan(q) THEN 1 ELSE 0 END) DESC NULLS LAST, q DESC NULLS LAST) AS rn,
           COUNT(*) OVER (PARTITION BY t, i, j, k) AS versions
    FROM (SELECT DISTINCT t, i, j, k, v, q, src_file, loaded_at FROM trade_flows) AS d
) AS ranked
WHERE rn = 1
