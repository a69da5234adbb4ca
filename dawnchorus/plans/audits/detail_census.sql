SELECT coalesce(sum(greatest(len(details), 1)), 0)::BIGINT AS detail_rows,
       count(DISTINCT id_universal) AS observations, count(DISTINCT form_key) AS forms
FROM observations
WHERE (item ->> '$.observers[0].protocol.protocol_name') LIKE 'STOC_EPS' AND NOT bad_details
