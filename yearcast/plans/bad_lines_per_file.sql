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
)
SELECT src_file,
    count(*) AS n_lines,
    count(*) FILTER (WHERE reason IS NULL) AS n_valid,
    count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid,
    max(landed_at) AS landed_at
FROM parsed
GROUP BY src_file
