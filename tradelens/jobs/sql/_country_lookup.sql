SELECT country_code, iso3, country_name, region, is_key_player
FROM (
    SELECT country_code, iso3, trim(country_name) AS country_name, region, is_key_player,
           row_number() OVER (PARTITION BY country_code
                              ORDER BY trim(country_name) NULLS FIRST, iso3 NULLS FIRST,
                                       region NULLS FIRST, is_key_player NULLS FIRST) AS rn
    FROM countries
) AS ranked
WHERE rn = 1
