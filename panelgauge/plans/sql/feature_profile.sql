-- uses: fact_cells
SELECT
    feature,
    year,
    count(value) AS present,
    count(*) - count(value) AS missing,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value,
    avg(value) AS mean_value
FROM fact_cells
GROUP BY feature, ROLLUP (year)
