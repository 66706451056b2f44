SELECT *, timezone('America/New_York', timezone('UTC', bar_ts)) AS local_ts
FROM {{complete_bars}}
WHERE local_ts::TIME >= TIME '09:30:00' AND local_ts::TIME < TIME '16:01:00'
