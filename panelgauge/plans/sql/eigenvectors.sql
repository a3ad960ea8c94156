-- The principal components of each fit, by cyclic Jacobi rotations on flat, row-major lists:
-- `a` is the covariance matrix on its way to a diagonal one, and `v` collects the rotations.
-- uses: filled_cells
WITH RECURSIVE covariances AS (
    SELECT fit, x.feature AS first, y.feature AS second, covar_samp(x.scaled, y.scaled) AS entry
    FROM filled_cells x JOIN filled_cells y USING (fit, country_code, year)
    WHERE x.scaled IS NOT NULL AND y.scaled IS NOT NULL
    GROUP BY ALL
), rotations AS (
    SELECT
        fit,
        list(DISTINCT first ORDER BY first) AS features,
        count(DISTINCT first) AS d,
        0 AS step,
        list(entry ORDER BY first, second) AS a,
        list((first = second)::DOUBLE ORDER BY first, second) AS v
    FROM covariances
    GROUP BY fit
    UNION ALL
    SELECT
        fit,
        features,
        d,
        step + 1,
        [
            CASE i // d
                WHEN p THEN c * turned[i + 1] - s * turned[q * d + i % d + 1]
                WHEN q THEN c * turned[i + 1] + s * turned[p * d + i % d + 1]
                ELSE turned[i + 1]
            END
            FOR i IN range(d * d)
        ],
        turned[d * d + 1:]
    FROM (
        SELECT
            *,
            [
                CASE i % d
                    WHEN p THEN c * stacked[i + 1] - s * stacked[i + q - p + 1]
                    WHEN q THEN c * stacked[i + 1] + s * stacked[i + p - q + 1]
                    ELSE stacked[i + 1]
                END
                FOR i IN range(2 * d * d)
            ] AS turned
        FROM (
            SELECT
                *,
                a || v AS stacked,
                step // d % d AS p,
                step % d AS q,
                a[p * d + q + 1] AS off_diagonal,
                if(
                    p = q OR off_diagonal = 0,
                    0,
                    atan(2 * off_diagonal / (a[q * d + q + 1] - a[p * d + p + 1])) / 2
                ) AS angle,
                cos(angle) AS c,
                sin(angle) AS s
            FROM rotations
            WHERE step < 5 * d * d
        )
    )
), entries AS (
    SELECT *, unnest(range(d * d)) AS i FROM rotations WHERE step = 5 * d * d
)
SELECT
    fit,
    i % d AS axis,
    features[i // d + 1] AS feature,
    v[i + 1] AS loading,
    greatest(a[axis * d + axis + 1], 0) AS eigenvalue,
    eigenvalue / sum(eigenvalue) OVER (PARTITION BY fit, feature) AS variance_ratio
FROM entries
