SELECT (SELECT min(last_ts) FROM portals) AS low_watermark, count(*) AS newer_observations
FROM observations WHERE updated_at > (SELECT min(last_ts) FROM portals)
