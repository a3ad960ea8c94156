-- The score rows that pass a selection's filters other than years; `in_years` applies that one.
-- uses: country_scores
SELECT
    selection_id,
    country_scores.*,
    coalesce(len(slice_years), 0) = 0 OR list_contains(slice_years, year) AS in_years
FROM dashboard_selections JOIN country_scores
    ON (coalesce(len(regions), 0) = 0 OR list_contains(regions, region))
    AND (coalesce(len(income_levels), 0) = 0 OR list_contains(income_levels, income_level))
    AND (coalesce(len(country_names), 0) = 0 OR list_contains(country_names, country_name))
    AND (coalesce(name_search, '') = '' OR contains(lower(country_name), lower(name_search)))
