-- The usable records of the feed, each once.
SELECT DISTINCT *
FROM observations
WHERE country_code <> '' AND year BETWEEN 2013 AND 2022 AND isfinite(value)
