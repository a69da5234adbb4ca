SELECT 'observation' AS kind, site, id, item FROM observations_json
WHERE (site, id) = ('vn07', 474534)
UNION ALL
SELECT 'form', site, id, item FROM forms WHERE form_key = '65_354745'
