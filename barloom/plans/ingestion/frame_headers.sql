WITH levels AS (
    SELECT *,
           coalesce(
               list_position(
                   [list_has_any([lower(name) FOR name IN level],
                                 ['open', 'high', 'low', 'close', 'adj close', 'adj_close', 'volume'])
                    FOR level IN header_levels],
                   true),
               nullif(len(header_levels), 0))::INT AS header_level
    FROM provider_frames
)
SELECT *,
       coalesce([replace(trim(lower(name), ' '), ' ', '_') FOR name IN header_levels[header_level]], []) AS names,
       CASE WHEN list_contains(names, 'close') THEN 'close'
            WHEN list_contains(names, 'adj_close') THEN 'adj_close' END AS close_source
FROM levels
