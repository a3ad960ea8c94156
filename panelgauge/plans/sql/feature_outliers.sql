-- uses: fact_cells
WITH quartiles AS (
    SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM fact_cells
    GROUP BY feature
)
SELECT
    country_code,
    year,
    feature,
    value,
    q1 - 3 * (q3 - q1) AS lower_fence,
    q3 + 3 * (q3 - q1) AS upper_fence
FROM fact_cells JOIN quartiles USING (feature)
WHERE value < lower_fence OR value > upper_fence
