-- uses: fact_cells, wide_panel
WITH fed AS (
    FROM wide_panel
    UNPIVOT INCLUDE NULLS (
        delivered FOR feature IN (COLUMNS(* EXCLUDE (country_code, country_name, year)))
    )
)
SELECT
    feature,
    year,
    count(*) FILTER (value = delivered) AS equal,
    count(*) FILTER (value <> delivered) AS different,
    count(value) FILTER (delivered IS NULL) AS stored_only,
    count(delivered) FILTER (value IS NULL) AS delivered_only,
    max(abs(delivered - value)) AS largest_difference
FROM fact_cells FULL JOIN fed USING (country_code, year, feature)
GROUP BY ALL
