-- uses: selected_rows
WITH yearly AS (
    SELECT selection_id, year, in_years, sum(hundredths) AS total, count(*) AS n
    FROM selected_rows
    GROUP BY ALL
), now AS (
    SELECT * FROM yearly WHERE in_years QUALIFY year = max(year) OVER (PARTITION BY selection_id)
)
SELECT
    chosen.selection_id,
    now.year AS current_year,
    now.total / now.n / 100 AS avg_current,
    past.total / past.n / 100 AS avg_previous,
    round((now.total * past.n - past.total * now.n) / (now.n * past.n)) / 100 + 0 AS score_change
FROM dashboard_selections chosen
LEFT JOIN now ON now.selection_id = chosen.selection_id
LEFT JOIN yearly past ON past.selection_id = chosen.selection_id AND past.year = now.year - 1
