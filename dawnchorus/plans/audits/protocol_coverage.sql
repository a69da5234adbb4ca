SELECT if(id_universal IS NULL, NULL, split_part(id_universal, '_', 1)) AS id_prefix,
       count(DISTINCT (f.site, f.id)) AS nbform, count(o.id) AS nbobs,
       min(survey_date) AS min_date_start, max(survey_date) AS max_date_start,
       count(*) FILTER (o.has_protocol) AS has_protocol,
       count(*) FILTER (NOT o.has_protocol) AS hasno_protocol
FROM forms f LEFT JOIN observations o USING (form_key)
WHERE protocol_name LIKE 'STOC_EPS' AND survey_date > DATE '2021-01-01'
  AND f.site IN (SELECT name_source FROM portals)
GROUP BY ALL
