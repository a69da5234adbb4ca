SELECT f.site AS form_site, f.id AS form_id, o.site, o.id, form_key,
       has_protocol IS FALSE AS lacks_protocol,
       count(*) FILTER (NOT has_protocol) OVER (PARTITION BY f.site, f.id) AS offenders, o.item
FROM forms f JOIN observations o USING (form_key)
WHERE protocol_name LIKE 'STOC_EPS'
QUALIFY offenders > 0
