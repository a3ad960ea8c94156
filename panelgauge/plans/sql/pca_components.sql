-- uses: eigenvectors
SELECT
    (dense_rank() OVER (ORDER BY eigenvalue DESC, axis))::INT AS component,
    feature,
    loading * sign(arg_max(loading, abs(loading)) OVER (PARTITION BY axis)) AS loading,
    eigenvalue,
    variance_ratio
FROM eigenvectors
WHERE fit = 'facts'
