-- The rows of a table named stamped, with the instant of their stamp as bar_ts.
SELECT *,
       CASE WHEN regexp_full_match(
                stamp, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN timezone('UTC', try_cast(
                stamp || if(regexp_matches(stamp, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ))
       END AS bar_ts
FROM stamped
