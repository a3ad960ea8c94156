-- uses: eigenvectors
SELECT
    fit,
    feature,
    sum(abs(loading) * variance_ratio) AS raw_weight,
    raw_weight / sum(raw_weight) OVER (PARTITION BY fit) AS weight
FROM eigenvectors
GROUP BY fit, feature
