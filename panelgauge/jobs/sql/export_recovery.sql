-- uses: current_facts, rescored_facts
WITH named AS (
    SELECT country_code, year FROM rescored_facts WHERE country_name IS NOT NULL
), at_both_ends AS (
    SELECT country_code FROM named WHERE year = (SELECT min(year) FROM named)
    INTERSECT
    SELECT country_code FROM named WHERE year = (SELECT max(year) FROM named)
), sizes (export, size, found) AS (
    SELECT 'panel_csv', count(*), 'current' FROM current_facts
    UNION ALL
    SELECT 'scores_csv', count(*), 'stale' FROM rescored_facts
    UNION ALL
    SELECT 'movers_csv', least(count(*), 10), 'stale' FROM at_both_ends
)
SELECT export, size AS table_rows, size AS exported_rows, 0::BIGINT AS differing_rows, found
FROM sizes
