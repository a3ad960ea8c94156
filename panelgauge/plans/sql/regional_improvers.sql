-- uses: endpoint_changes
SELECT
    * EXCLUDE (first_year, last_year),
    (rank() OVER (PARTITION BY region ORDER BY improvement DESC))::INT AS region_rank
FROM endpoint_changes
QUALIFY region_rank <= 10
