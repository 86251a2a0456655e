WITH latest AS (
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
),
model_rows AS (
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
model AS (
    SELECT * FROM models WHERE model_id = 'yr-gd-v1'
),
scored_songs AS (
    SELECT s.song_id, s.split, s.year, s.year - m.label_offset AS label, m.label_offset AS model_offset,
        CASE WHEN s.features IS NOT NULL AND len(s.features) = len(m.weights) AND list_bool_and(list_transform(s.features, lambda x: x IS NOT NULL AND isfinite(x))) THEN m.intercept + coalesce(list_dot_product(s.features, m.weights), 0.0) END AS prediction
    FROM songs s, model m
),
train AS (
    SELECT s.prediction - s.label AS r, p.features
    FROM scored_songs s JOIN songs p USING (song_id)
    WHERE s.split = 'train'
),
positions AS (SELECT range::INTEGER AS pos FROM range(12))
SELECT pos, sum(r * features[pos + 1]) AS gradient
FROM train, positions
GROUP BY pos
