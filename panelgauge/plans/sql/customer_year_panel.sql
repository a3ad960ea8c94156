WITH placed AS (
    SELECT *, o_custkey AS entity_id, year(o_orderdate)::INT AS year
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), spent AS (
    SELECT entity_id, year, sum(round(o_totalprice * 100)) FILTER (isfinite(o_totalprice)) AS cents
    FROM placed
    GROUP BY ALL
), lines AS (
    SELECT
        entity_id,
        year,
        avg(l_quantity) FILTER (isfinite(l_quantity)) AS avg_quantity,
        avg(round(l_discount * 100))
            FILTER (l_returnflag = 'R' AND isfinite(l_discount)) AS return_discount_pct,
        avg(round(l_tax * 100) - 4) FILTER (isfinite(l_tax)) AS tax_offset,
        avg(if(l_linestatus = 'O', 100, 0)) AS open_line_pct
    FROM placed JOIN lineitem ON l_orderkey = o_orderkey
    GROUP BY ALL
)
SELECT
    now.entity_id,
    now.year,
    now.cents / 100 AS spend,
    200 * (now.cents - past.cents) / nullif(now.cents + past.cents, 0) AS spend_growth_pct,
    lines.* EXCLUDE (entity_id, year)
FROM spent now
LEFT JOIN spent past ON past.entity_id = now.entity_id AND past.year = now.year - 1
LEFT JOIN lines ON lines.entity_id = now.entity_id AND lines.year = now.year
