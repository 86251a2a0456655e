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
train AS (
    SELECT features AS x, label AS y FROM songs WHERE split = 'train'
),
design AS (
    SELECT list_concat(x, [1.0]) AS z, y FROM train
),
g_cells AS (
    SELECT i, j, avg(z[i] * z[j]) AS g
    FROM design, range(1, 14) a(i), range(1, 14) b(j)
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
    FROM (SELECT i, avg(z[i] * y) AS r FROM design, range(1, 14) a(i) GROUP BY i)
),
ysq AS (
    SELECT avg(y * y) AS yy, count(*) AS n FROM design
),
descent(t, w, rmse, peak, done) AS (
    SELECT 0, list_concat(list_transform(range(12), lambda q: 0.0::DOUBLE), [1.0]), NULL::DOUBLE, NULL::DOUBLE, false
    UNION ALL
    SELECT t1, nw, rmse,
        list_max(list_transform(nw, lambda v: abs(v))),
        t1 >= 2 AND sqrt(list_sum(list_transform(range(1, 14), lambda q: (nw[q] - w[q]) ^ 2)))
            < 0.001 * greatest(sqrt(list_sum(list_transform(nw, lambda v: v * v))), 1.0)
    FROM (
        SELECT t + 1 AS t1, w,
            list_transform(range(1, 14), lambda q:
                (1 - (1.0 / sqrt(t + 1)) * 0.1) * w[q] - (1.0 / sqrt(t + 1)) * (list_dot_product(gm[q], w) - rv[q])) AS nw,
            sqrt(greatest(list_dot_product(w, list_transform(gm, lambda row: list_dot_product(row, w)))
                          - 2 * list_dot_product(w, rv) + yy, 0.0)) AS rmse
        FROM descent, gram, rhs, ysq
        WHERE t < 500 AND NOT done
    )
),
final AS (
    SELECT t AS iterations, w FROM descent WHERE t = (SELECT max(t) FROM descent)
),
requests AS (SELECT DISTINCT ON (request_id) request_id, features FROM score_requests),
offset_value AS (SELECT min(label_offset) AS label_offset FROM songs)
SELECT request_id,
    CASE WHEN features IS NOT NULL AND len(features) = 12
              AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v)))
         THEN list_sum(list_transform(range(1, 13), lambda q: coalesce(features[q], 0.0) * w[q])) + w[13] + label_offset
    END AS predicted_year
FROM requests, final, offset_value
