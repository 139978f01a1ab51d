SELECT CAST(row_number() OVER (ORDER BY is_key_player DESC NULLS LAST, trim(country_name) NULLS LAST,
                                      country_code NULLS LAST) AS INTEGER) AS position,
       country_code, iso3, trim(country_name) AS country_name, region, is_key_player
FROM countries
