-- CSV export lines that are neither data, header nor blank, with the first failing check.
WITH c AS (
    SELECT source_file, line_no, line,
        regexp_replace(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', ''), ';$', '') AS cl
    FROM csv_lines
), f AS (
    SELECT *, list_transform(string_split(cl, ','), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS p FROM c
), t AS (
    SELECT *, len(p) = 6 AS six,
        CASE WHEN len(p) = 6 AND regexp_matches(p[3], '^[+-]?[0-9]+$') THEN TRY_CAST(p[3] AS BIGINT) END AS ts,
        CASE WHEN len(p) = 6 AND regexp_matches(p[4], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(p[4] AS DOUBLE) END AS xv,
        CASE WHEN len(p) = 6 AND regexp_matches(p[5], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(p[5] AS DOUBLE) END AS yv,
        CASE WHEN len(p) = 6 AND regexp_matches(p[6], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(p[6] AS DOUBLE) END AS zv
    FROM f
), k AS (
    SELECT *,
        CASE
            WHEN cl = '' THEN 'blank'
            WHEN six AND array_to_string(p, ',') = 'user_id,activity,timestamp,x,y,z' THEN 'header'
            WHEN NOT six THEN 'field_count'
            WHEN p[1] = '' THEN 'empty_user'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN NOT coalesce(isfinite(xv) AND isfinite(yv) AND isfinite(zv), false) THEN 'bad_number'
            ELSE 'data'
        END AS kind
    FROM t
)
SELECT source_file, line_no, line, kind AS reason
FROM k WHERE kind NOT IN ('data', 'header', 'blank')
