-- The clean bars of each series' newest usable frame, within thirty days of the download.
WITH newest AS (
    SELECT frame_id, fetched_at
    FROM provider_frames
    WHERE frame_id IN (SELECT frame_id FROM {{audit_provider_frames}} WHERE status = 'ok')
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY fetched_at DESC, frame_id DESC) = 1
)
SELECT * FROM {{normalize_provider_frames}} JOIN newest USING (frame_id)
WHERE bar_ts >= fetched_at - INTERVAL 30 DAY
