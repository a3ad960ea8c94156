-- uses: latest_scores
WITH extremes AS (
    SELECT
        if(min(score) = max(score), 0.5, 0) AS margin,
        min(score) - margin AS low,
        max(score) + margin AS high,
        median(score) AS median_score,
        list(score) AS scores
    FROM latest_scores
), bins AS (
    SELECT *, unnest(range(30))::INT AS bin FROM extremes
)
SELECT
    bin,
    bin * ((high - low) / 30) + low AS lower_edge,
    if(bin = 29, high, (bin + 1) * ((high - low) / 30) + low) AS upper_edge,
    len([x FOR x IN scores IF x >= lower_edge AND (x < upper_edge OR bin = 29)]) AS row_count,
    median_score
FROM bins
