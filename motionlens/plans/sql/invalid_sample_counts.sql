-- Per user: all rows and the rows with null, NaN, infinite or any invalid axis.
SELECT user_id, count(*)::BIGINT AS n_rows,
    count(*) FILTER (WHERE x IS NULL OR y IS NULL OR z IS NULL)::BIGINT AS n_null,
    count(*) FILTER (WHERE coalesce(isnan(x), false) OR coalesce(isnan(y), false) OR coalesce(isnan(z), false))::BIGINT AS n_nan,
    count(*) FILTER (WHERE coalesce(isinf(x), false) OR coalesce(isinf(y), false) OR coalesce(isinf(z), false))::BIGINT AS n_infinite,
    count(*) FILTER (WHERE NOT coalesce(isfinite(x) AND isfinite(y) AND isfinite(z), false))::BIGINT AS n_invalid
FROM acceleration GROUP BY user_id
