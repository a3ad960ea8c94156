-- uses: country_scores
WITH checked AS (
    SELECT
        selection_id,
        country_scores.*,
        coalesce(len(slice_years), 0) = 0 OR list_contains(slice_years, year) AS in_years,
        coalesce(len(regions), 0) = 0 OR list_contains(regions, region) AS in_regions,
        coalesce(len(country_names), 0) = 0
            OR list_contains(country_names, country_name) AS in_names
    FROM dashboard_selections JOIN country_scores
        ON (coalesce(len(income_levels), 0) = 0 OR list_contains(income_levels, income_level))
        AND (coalesce(name_search, '') = '' OR contains(lower(country_name), lower(name_search)))
), offered (selection_id, slicer, option_value, country_code) AS (
    SELECT selection_id, 'year', year::VARCHAR, country_code
    FROM checked WHERE in_regions AND in_names
    UNION ALL
    SELECT selection_id, 'region', region, country_code
    FROM checked WHERE in_years AND in_names
    UNION ALL
    SELECT selection_id, 'country_name', country_name, country_code
    FROM checked WHERE in_years AND in_regions
), listed (selection_id, slicer, option_value) AS (
    SELECT selection_id, 'year', unnest(slice_years)::VARCHAR FROM dashboard_selections
    UNION ALL
    SELECT selection_id, 'region', unnest(regions) FROM dashboard_selections
    UNION ALL
    SELECT selection_id, 'country_name', unnest(country_names) FROM dashboard_selections
)
SELECT
    selection_id,
    slicer,
    option_value,
    count(country_code) AS row_count,
    count(DISTINCT country_code) AS countries,
    bool_or(country_code IS NULL) AS selected
FROM (FROM offered UNION ALL SELECT *, NULL FROM listed WHERE option_value IS NOT NULL)
GROUP BY ALL
