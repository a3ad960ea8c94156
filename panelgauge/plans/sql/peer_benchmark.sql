-- uses: country_scores, filled_cells
WITH years AS (
    SELECT min(year) AS first_year, max(year) AS last_year FROM country_scores
), gains AS (
    SELECT country_code, late.hundredths - early.hundredths AS gain
    FROM years, country_scores early JOIN country_scores late USING (country_code)
    WHERE early.year = first_year AND late.year = last_year
), starts AS (
    SELECT country_code, gain, list(scaled ORDER BY feature) AS point
    FROM years, filled_cells JOIN gains USING (country_code)
    WHERE fit = 'facts' AND year = first_year AND scaled IS NOT NULL
    GROUP BY ALL
), peers AS (
    SELECT
        own.country_code,
        peer.country_code AS peer_code,
        list_distance(own.point, peer.point) AS distance,
        own.gain,
        peer.gain AS peer_gain,
        row_number() OVER (PARTITION BY own.country_code ORDER BY distance, peer_code) AS peer_rank
    FROM starts own JOIN starts peer ON own.country_code <> peer.country_code
    QUALIFY peer_rank <= 5
)
SELECT
    country_code,
    peer_rank::INT AS peer_rank,
    peer_code,
    distance,
    gain / 100 AS improvement,
    peer_gain / 100 AS peer_improvement,
    round(avg(gain - peer_gain) OVER (PARTITION BY country_code) / 100, 6) AS excess
FROM peers
