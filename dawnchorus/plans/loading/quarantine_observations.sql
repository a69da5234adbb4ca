WITH attached AS (SELECT * FROM observations WHERE form_key IS NOT NULL)
SELECT site, id, 'species' AS field, 0 AS detail_pos, species_text AS raw_value
FROM attached WHERE bad_species
UNION ALL
SELECT site, id, 'details', 0, NULL FROM attached WHERE bad_details
UNION ALL
SELECT site, id, 'count', d.detail_pos, d.count_text
FROM (SELECT site, id, unnest(bad_counts) AS d FROM attached)
