SELECT seq, kind, op, feed.site, feed.id, form_key,
       CASE WHEN relevant IS NOT TRUE THEN 'ignored'
            WHEN op = 'D' OR is_valid THEN 'accepted' ELSE 'rejected' END AS route
FROM feed
JOIN (SELECT seq, form_key, protocol_name LIKE 'STOC_%' AS relevant, len(faults) = 0 AS is_valid
      FROM all_forms
      UNION ALL
      SELECT seq, form_key, form_key IS NOT NULL, is_valid FROM all_observations) USING (seq)
