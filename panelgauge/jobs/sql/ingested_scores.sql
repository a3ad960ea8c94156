-- The score table after an ingest, without its segments, which SQL can't state.
-- uses: filled_panels, fitted_scores, first_listings
SELECT filled_panels.* EXCLUDE (fit), first_listings.region, first_listings.income_level, score
FROM filled_panels
JOIN fitted_scores USING (fit, country_code, year)
LEFT JOIN first_listings ON code = country_code
WHERE fit = 'loaded'
