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
means AS (
    SELECT [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4]), avg(features[5]),
         avg(features[6]), avg(features[7]), avg(features[8]), avg(features[9]), avg(features[10]),
         avg(features[11]), avg(features[12])] AS m
    FROM songs WHERE split = 'train'
)
SELECT song_id, label, split,
    list_transform(range(1, 13), lambda j: features[j] - m[j]) AS features
FROM songs, means
