SELECT song_id, year, features, updated_at, loaded_at
FROM song_points
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY updated_at DESC) = 1
