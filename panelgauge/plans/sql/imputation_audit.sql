-- uses: filled_cells
SELECT
    region,
    year,
    feature,
    count(value) AS reported,
    count(known) - count(value) AS country_filled,
    count(filled) - count(known) AS overall_filled,
    count(*) - count(filled) AS still_missing,
    overall_median
FROM filled_cells LEFT JOIN dim_country ON code = country_code
WHERE fit = 'facts'
GROUP BY ALL
