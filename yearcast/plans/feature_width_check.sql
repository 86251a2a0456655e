WITH latest AS (
    SELECT * FROM song_points
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY updated_at DESC) = 1
)
SELECT len(features)::INTEGER AS width, count(*) AS n_songs, coalesce(len(features) = 12, false) AS expected
FROM latest GROUP BY len(features)
