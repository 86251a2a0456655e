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
splits AS (
    SELECT * FROM (VALUES ('train', 0), ('validation', 1), ('test', 2)) AS t(split, ord)
),
m AS (SELECT avg(label) AS train_mean FROM songs WHERE split = 'train'),
per AS (
    SELECT split, count(*) AS n, sqrt(avg((label - (SELECT train_mean FROM m)) ^ 2)) AS rmse
    FROM songs GROUP BY split
)
SELECT s.split, coalesce(per.n, 0) AS n, (SELECT train_mean FROM m) AS train_mean,
    CASE WHEN (SELECT train_mean FROM m) IS NOT NULL THEN per.rmse END AS rmse
FROM splits s LEFT JOIN per USING (split)
ORDER BY s.ord
