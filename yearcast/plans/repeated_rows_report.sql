SELECT
    (SELECT count(*) FROM song_points) AS n_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM song_points)) AS n_distinct_rows,
    (SELECT count(DISTINCT song_id) FROM song_points) AS n_songs,
    (SELECT count(*) FROM (
        SELECT song_id FROM song_points GROUP BY song_id HAVING count(DISTINCT updated_at) >= 2
    )) AS n_multi_version
