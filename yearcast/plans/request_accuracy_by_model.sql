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
requests AS (
    SELECT DISTINCT ON (request_id) * FROM score_requests
),
inputs AS (
    SELECT r.request_id, r.song_id, r.model_id, r.requested_at, m.model_id AS known, m.intercept, m.weights,
        m.label_offset, CASE WHEN kind = 'interaction' THEN list_concat(r.features, flatten(list_transform(r.features, lambda a: list_transform(r.features, lambda b: a * b)))) ELSE r.features END AS v
    FROM requests r LEFT JOIN models m ON r.model_id = m.model_id
),
predicted AS (
    SELECT *, CASE WHEN v IS NOT NULL AND len(v) = len(weights) AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x))) THEN intercept + coalesce(list_sum(list_transform(range(1, len(v) + 1), lambda i: v[i] * weights[i])), 0.0) END AS pred FROM inputs
),
scored AS (
    SELECT request_id, song_id, model_id, requested_at,
        CASE WHEN known IS NOT NULL AND pred IS NOT NULL THEN pred END AS prediction,
        CASE WHEN known IS NOT NULL AND pred IS NOT NULL THEN pred + label_offset END AS predicted_year,
        CASE WHEN known IS NULL THEN 'unknown_model' WHEN pred IS NULL THEN 'bad_features' ELSE 'ok' END AS status
    FROM predicted
),
latest AS (
    SELECT * FROM song_points
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY updated_at DESC) = 1
),
classified AS (
    SELECT *,
        CASE
            WHEN year IS NULL THEN 'no_year'
            WHEN features IS NULL THEN 'no_features'
            WHEN len(features) <> 12 THEN 'width'
            WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_value'
            WHEN NOT list_bool_and(list_transform(features, lambda x: isfinite(x))) THEN 'not_finite'
        END AS reason
    FROM latest
),
kept AS (
    SELECT song_id, year, features FROM classified WHERE reason IS NULL
),
songs AS (
    SELECT song_id, year,
        year - (SELECT min(year) FROM kept) AS label,
        (SELECT min(year) FROM kept) AS label_offset,
        features,
        CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
    FROM (
        SELECT *, ('0x' || substr(md5('42:' || song_id::VARCHAR), 1, 8))::BIGINT::DOUBLE
                  / 4294967296.0::DOUBLE AS u
        FROM kept
    )
)
SELECT r.model_id, count(*) AS n, sqrt(avg((r.predicted_year - s.year) ^ 2)) AS rmse
FROM scored r JOIN songs s ON r.song_id = s.song_id
WHERE r.status = 'ok'
GROUP BY r.model_id
