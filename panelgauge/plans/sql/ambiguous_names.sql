SELECT
    typed.name,
    count(*) FILTER (found.name = typed.name) AS countries_named,
    count(DISTINCT found.name) AS names_found,
    count(*) AS countries_found
FROM (SELECT DISTINCT name FROM dim_country WHERE name <> '') typed
JOIN dim_country found ON contains(lower(found.name), lower(typed.name))
GROUP BY typed.name
HAVING countries_found > 1
