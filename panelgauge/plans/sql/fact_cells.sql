-- The current facts with one row per feature, gaps included.
-- uses: current_facts
SELECT country_code, country_name, year, feature, value
FROM current_facts
UNPIVOT INCLUDE NULLS (
    value FOR feature IN (COLUMNS(* EXCLUDE (id, country_code, country_name, year)))
)
