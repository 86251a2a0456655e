WITH model_rows AS (
    SELECT DISTINCT ON (model_id, term) * FROM model_weights
),
models AS (
    SELECT model_id,
        any_value(kind) AS kind,
        max(label_offset) AS label_offset,
        coalesce(sum(CASE WHEN term = -1 THEN weight END), 0.0) AS intercept,
        coalesce(list(weight ORDER BY term) FILTER (WHERE term >= 0), []) AS weights
    FROM model_rows
    GROUP BY model_id
),
rows AS (
    SELECT DISTINCT * FROM song_points
),
usable AS (
    SELECT * FROM rows
    WHERE year IS NOT NULL AND features IS NOT NULL AND len(features) = 12
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
),
model AS (SELECT * FROM models WHERE model_id = 'yr-ridge-v3')
SELECT to_timestamp(floor(epoch_us(u.updated_at) / 86400000000) * 86400) AS window_start, count(*) AS n,
    sqrt(avg((m.intercept + list_sum(list_transform(range(1, 13), lambda i: coalesce(u.features[i], 0.0) * m.weights[i])) + m.label_offset - u.year) ^ 2)) AS rmse
FROM usable u, model m
GROUP BY 1
