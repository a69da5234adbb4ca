SELECT name_source, p.last_ts AS old_ts, TIMESTAMP '2019-09-05 09:05:00' AS last_ts,
       (SELECT count(*) FROM observations
        WHERE site = name_source AND updated_at > TIMESTAMP '2019-09-05 09:05:00'
          AND updated_at <= p.last_ts) AS replayed
FROM portals p
