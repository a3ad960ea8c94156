-- The rejected records without their raw text, whose layout is free.
-- uses: checked_figures
SELECT page_id, record_no, indicator_code, country_code, reason
FROM checked_figures
WHERE reason IS NOT NULL
