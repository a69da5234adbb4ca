WITH flagged AS (
    SELECT id, source_id_universal, CASE
        WHEN length(observateur) > 100 OR length(site_name) > 250 OR length(source_bdd) > 50
          OR length(source_id_universal) > 250 OR length(type_eps) > 20
          OR list_max([length(code) FOR code IN [
                 p_milieu, p_type, p_cat1, p_cat2, p_ss_cat1, p_ss_cat2,
                 s_milieu, s_type, s_cat1, s_cat2, s_ss_cat1, s_ss_cat2, passage_mnhn]]) > 10
            THEN 'length'
        WHEN type_eps NOT IN ('Point', 'Transect') THEN 'allowed' END AS broken
    FROM stored_surveys
),
judged AS (
    SELECT id, broken, min(id) FILTER (broken IS NULL) OVER (
        PARTITION BY source_id_universal, if(source_id_universal IS NULL, id, 0)) AS target
    FROM flagged
),
judged_rows AS (
    SELECT o.id, id_releve, target, CASE
        WHEN length(codesp_euring) > 10 OR length(distance) > 50 OR length(source_bdd) > 50
          OR length(source_id_universal) > 50 THEN 'length'
        WHEN id_releve IS NOT NULL AND target IS NULL THEN 'reference' END AS broken
    FROM stored_observations o LEFT JOIN judged ON judged.id = id_releve
)
SELECT 'stored_surveys' AS table_name, id,
       CASE WHEN target = id THEN 'kept' WHEN target != id THEN 'merged' ELSE 'rejected' END AS outcome,
       if(target IS NULL, broken, NULL) AS rule_name, target AS survey_id
FROM judged
UNION ALL
SELECT 'stored_observations', id,
       CASE WHEN broken IS NOT NULL THEN 'rejected' WHEN target != id_releve THEN 'moved' ELSE 'kept' END,
       broken, if(broken IS NULL, target, NULL)
FROM judged_rows
