-- uses: current_facts
SELECT current_facts.* EXCLUDE (id), region, income_level, code IS NOT NULL AS in_dimension
FROM current_facts LEFT JOIN dim_country ON code = country_code
