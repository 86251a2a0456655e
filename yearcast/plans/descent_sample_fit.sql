WITH RECURSIVE latest AS (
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
sample AS (
    SELECT features[1:3] AS x, label AS y FROM songs WHERE split = 'train' ORDER BY song_id LIMIT 10
),
design AS (
    SELECT x AS z, y FROM sample
),
g_cells AS (
    SELECT i, j, avg(z[i] * z[j]) AS g
    FROM design, range(1, 4) a(i), range(1, 4) b(j)
    GROUP BY i, j
),
g_rows AS (
    SELECT i, list(g ORDER BY j) AS g_row FROM g_cells GROUP BY i
),
gram AS (
    SELECT list(g_row ORDER BY i) AS gm FROM g_rows
),
rhs AS (
    SELECT list(r ORDER BY i) AS rv
    FROM (SELECT i, avg(z[i] * y) AS r FROM design, range(1, 4) a(i) GROUP BY i)
),
ysq AS (
    SELECT avg(y * y) AS yy, count(*) AS n FROM design
),
descent(t, w, rmse) AS (
    SELECT 0, [0.0::DOUBLE, 0.0, 0.0], NULL::DOUBLE
    UNION ALL
    SELECT t + 1,
        list_transform(range(1, 4), lambda q: w[q] - (1.0 / sqrt(t + 1)) * (list_dot_product(gm[q], w) - rv[q])),
        sqrt(greatest(list_dot_product(w, list_transform(gm, lambda row: list_dot_product(row, w)))
                      - 2 * list_dot_product(w, rv) + yy, 0.0))
    FROM descent, gram, rhs, ysq
    WHERE t < 5
)
SELECT t::INTEGER AS iteration, rmse AS train_rmse, w AS weights FROM descent WHERE t >= 1
