WITH ids AS (
    SELECT DISTINCT song_id FROM song_points
),
hashed AS (
    SELECT song_id, ('0x' || substr(md5('42:' || song_id::VARCHAR), 1, 8))::BIGINT::DOUBLE
                    / 4294967296.0::DOUBLE AS u
    FROM ids
)
SELECT song_id, u, CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
FROM hashed
