-- uses: wide_panel, filled_cells, fitted_weights
WITH model AS (
    SELECT DISTINCT feature, overall_median, low, high, weight
    FROM filled_cells JOIN fitted_weights USING (fit, feature)
    WHERE fit = 'facts'
), cells AS (
    FROM wide_panel
    UNPIVOT INCLUDE NULLS (
        value FOR feature IN (COLUMNS(* EXCLUDE (country_code, country_name, year)))
    )
), prepared AS (
    SELECT
        *,
        median(value) OVER (PARTITION BY country_code, feature) AS own_median,
        coalesce(value, own_median, overall_median) AS x,
        if(low < high, (x - low) / (high - low), 0) AS scaled
    FROM cells JOIN model USING (feature)
)
SELECT
    country_code,
    year,
    round_even(sum(scaled * weight) * 100 * 100, 0) / 100 AS score,
    bool_or(x NOT BETWEEN low AND high) AS out_of_range
FROM prepared
GROUP BY ALL
