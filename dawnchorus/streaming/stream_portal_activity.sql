SELECT site, edit_day, count(*) FILTER (op = 'I') AS inserts, count(*) FILTER (op = 'U') AS updates,
       count(*) FILTER (op = 'D') AS deletes, count(*) FILTER (lag_s > 86400) AS late_events,
       max(lag_s) AS max_lag_s
FROM (SELECT feed.site, op, updated_at::DATE AS edit_day,
             (epoch(date_trunc('second', landed_ts)) - epoch(updated_at))::BIGINT AS lag_s
      FROM feed JOIN all_observations USING (seq))
GROUP BY ALL
