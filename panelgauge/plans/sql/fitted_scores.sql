-- The scores of every fit, also as whole hundredths, with the stored dimension's attributes.
-- uses: filled_cells, fitted_weights
WITH summed AS (
    SELECT
        fit,
        country_code,
        country_name,
        year,
        round_even(sum(scaled * weight ORDER BY feature) * 100 * 100, 0)::BIGINT AS hundredths,
        count(*)::INT AS features_used,
        count(value)::INT AS features_present
    FROM filled_cells JOIN fitted_weights USING (fit, feature)
    GROUP BY ALL
)
SELECT summed.*, hundredths / 100 AS score, region, income_level, code IS NOT NULL AS in_dimension
FROM summed LEFT JOIN dim_country ON code = country_code
