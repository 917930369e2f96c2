WITH variables AS (
    SELECT {distancefromobject: distancefromobject::DOUBLE, magnitude: magnitude, x: x, y: y, z: z}::MAP(VARCHAR, DOUBLE) AS v
    FROM matches
    WHERE distancefromobject BETWEEN 0 AND 4000 AND magnitude IS NOT NULL
), names AS (
    SELECT unnest(['distancefromobject', 'magnitude', 'x', 'y', 'z']) AS name
), paired AS (
    SELECT a.name AS column_a, b.name AS column_b, v[a.name] AS value_a, v[b.name] AS value_b
    FROM names a JOIN names b ON a.name < b.name LEFT JOIN variables ON true
)
SELECT column_a, column_b, count(value_a) AS row_count, covar_samp(value_a, value_b) AS covariance,
    CASE WHEN min(value_a) < max(value_a) AND min(value_b) < max(value_b) THEN corr(value_a, value_b) END AS correlation
FROM paired
GROUP BY column_a, column_b
