WITH limits(table_name, columns, most) AS (VALUES
    ('stored_surveys', ['observateur'], 100),
    ('stored_surveys', ['site_name', 'source_id_universal'], 250),
    ('stored_surveys', ['p_milieu', 'p_type', 'p_cat1', 'p_cat2', 'p_ss_cat1', 'p_ss_cat2',
                        's_milieu', 's_type', 's_cat1', 's_cat2', 's_ss_cat1', 's_ss_cat2',
                        'passage_mnhn'], 10),
    ('stored_surveys', ['source_bdd'], 50),
    ('stored_surveys', ['type_eps'], 20),
    ('stored_observations', ['codesp_euring'], 10),
    ('stored_observations', ['distance', 'source_bdd', 'source_id_universal'], 50)
),
stored AS (
    SELECT 'stored_surveys' AS table_name, id, to_json(s) AS content FROM stored_surveys s
    UNION ALL SELECT 'stored_observations', id, to_json(o) FROM stored_observations o
)
SELECT table_name, id, column_name, 'length' AS rule_name
FROM stored JOIN (SELECT table_name, unnest(columns) AS column_name, most FROM limits)
    USING (table_name)
WHERE length(content ->> column_name) > most
UNION ALL
SELECT 'stored_surveys', id, 'source_id_universal', 'unique' FROM stored_surveys
QUALIFY count(source_id_universal) OVER (PARTITION BY source_id_universal) > 1
UNION ALL
SELECT 'grid_squares', id, 'numnat', 'unique' FROM grid_squares
QUALIFY count(numnat) OVER (PARTITION BY numnat) > 1
UNION ALL
SELECT 'stored_surveys', id, 'type_eps', 'allowed' FROM stored_surveys
WHERE type_eps NOT IN ('Point', 'Transect')
UNION ALL
SELECT 'stored_observations', id, 'id_releve', 'reference' FROM stored_observations
WHERE id_releve IS NOT NULL AND id_releve NOT IN (SELECT id FROM stored_surveys)
