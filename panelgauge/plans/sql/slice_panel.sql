-- uses: selected_rows
SELECT selection_id, country_code, year, country_name, region, income_level, score
FROM selected_rows
WHERE in_years
