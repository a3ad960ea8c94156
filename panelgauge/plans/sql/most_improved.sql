-- uses: endpoint_changes
SELECT
    (row_number() OVER (ORDER BY improvement DESC, country_code))::INT AS place,
    country_code,
    country_name,
    score_start,
    score_end,
    improvement
FROM endpoint_changes
QUALIFY place <= 10
