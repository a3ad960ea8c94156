-- uses: checked_figures
SELECT page_id, record_no, indicator_code, country_code, country_name, year, value
FROM checked_figures
WHERE reason IS NULL
