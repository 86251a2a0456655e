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
reg_candidates(candidate, step, max_iter, reg) AS (
    VALUES (0, 1.0, 500, 0.1), (1, 1.0, 500, 1e-10), (2, 1.0, 500, 1e-5), (3, 1.0, 500, 1.0)
),
reg_search(candidate, step, max_iter, reg, t, w, peak, bad, done) AS (
    SELECT candidate, step, max_iter, reg, 0, list_concat(list_transform(range(12), lambda q: 0.0::DOUBLE), [1.0]), 0.0::DOUBLE, false, false FROM reg_candidates
    UNION ALL
    SELECT candidate, step, max_iter, reg, t1, nw,
        CASE WHEN list_bool_and(list_transform(nw, lambda v: isfinite(v)))
             THEN greatest(peak, list_max(list_transform(nw, lambda v: abs(v)))) ELSE peak END,
        bad OR NOT list_bool_and(list_transform(nw, lambda v: isfinite(v))),
        t1 >= 2 AND sqrt(list_sum(list_transform(range(1, 14), lambda q: (nw[q] - w[q]) ^ 2)))
            < 0.001 * greatest(sqrt(list_sum(list_transform(nw, lambda v: v * v))), 1.0)
    FROM (
        SELECT candidate, step, max_iter, reg, t + 1 AS t1, w, peak, bad,
            list_transform(range(1, 14), lambda q:
                (1 - (step / sqrt(t + 1)) * reg) * w[q] - (step / sqrt(t + 1)) * (list_dot_product(gm[q], w) - rv[q])) AS nw
        FROM reg_search, gram, rhs
        WHERE t < max_iter AND NOT done
    )
),
reg_search_final AS (
    SELECT candidate, step, max_iter, reg, t AS iterations, w,
        CASE WHEN bad THEN 'diverged' WHEN peak > 1e12 THEN 'unstable' ELSE 'ok' END AS status
    FROM reg_search
    QUALIFY row_number() OVER (PARTITION BY candidate ORDER BY t DESC) = 1
),
reg_search_scored AS (
    SELECT f.candidate, f.step, f.max_iter, f.reg, f.iterations, f.status,
        CASE WHEN f.status = 'ok' THEN (
            SELECT sqrt(avg((list_dot_product(s.features, f.w[1:12]) + f.w[13] - s.label) ^ 2))
            FROM songs s WHERE s.split = 'validation'
        ) END AS validation_rmse
    FROM reg_search_final f
),
reg_best AS (
    SELECT candidate, reg FROM reg_search_scored WHERE validation_rmse IS NOT NULL
    ORDER BY validation_rmse, candidate LIMIT 1
)
SELECT candidate::INTEGER AS candidate, reg AS reg_param, iterations::INTEGER AS iterations, validation_rmse, status,
    candidate = coalesce((SELECT candidate FROM reg_best), -1) AS is_best
FROM reg_search_scored
