WITH rows AS (
    SELECT DISTINCT * FROM song_points
)
SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_rows,
    count(*) FILTER (WHERE loaded_at > updated_at + INTERVAL 24 HOURS) AS n_late
FROM rows GROUP BY 1
