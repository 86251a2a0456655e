WITH lines AS (
    SELECT src_file, line_no, any_value(value) AS value, max(landed_at) AS landed_at
    FROM song_lines
    GROUP BY src_file, line_no
),
fields AS (
    SELECT *, list_transform(string_split(value, ','), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS f
    FROM lines
),
parsed AS (
    SELECT *,
        list_transform(f, lambda x: TRY_CAST(x AS DOUBLE)) AS v,
        CASE
            WHEN trim(value, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'blank'
            WHEN len(f) <> 13 THEN 'width'
            WHEN NOT list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'not_number'
            WHEN NOT list_bool_and(list_transform(f, lambda x: isfinite(TRY_CAST(x AS DOUBLE)))) THEN 'not_finite'
        END AS reason
    FROM fields
),
valid AS (
    SELECT src_file, line_no, v[1] AS year, v[2:13] AS features
    FROM parsed
    WHERE reason IS NULL
),
labelled AS (
    SELECT src_file, line_no, year,
        year - (SELECT min(year) FROM valid) AS label,
        (SELECT min(year) FROM valid) AS label_offset,
        features,
        CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
    FROM (
        SELECT *, ('0x' || substr(md5('42:' || src_file || ':' || line_no::VARCHAR), 1, 8))::BIGINT::DOUBLE
                  / 4294967296.0::DOUBLE AS u
        FROM valid
    )
),
splits AS (
    SELECT * FROM (VALUES ('train', 0), ('validation', 1), ('test', 2)) AS t(split, ord)
),
m AS (SELECT avg(label) AS train_mean FROM labelled WHERE split = 'train'),
per AS (
    SELECT split, count(*) AS n, sqrt(avg((label - (SELECT train_mean FROM m)) ^ 2)) AS rmse
    FROM labelled GROUP BY split
)
SELECT s.split, coalesce(per.n, 0) AS n, (SELECT train_mean FROM m) AS train_mean,
    CASE WHEN (SELECT train_mean FROM m) IS NOT NULL THEN per.rmse END AS rmse
FROM splits s LEFT JOIN per USING (split)
ORDER BY s.ord
