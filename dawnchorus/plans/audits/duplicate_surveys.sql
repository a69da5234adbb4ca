WITH doubles AS (
    SELECT id, carre_numnat, survey_date, point_num,
           count(*) OVER visit AS group_size, min(id) OVER visit AS first_id
    FROM stored_surveys
    WHERE starts_with(source_bdd, 'vn')
      AND carre_numnat IS NOT NULL AND survey_date IS NOT NULL AND point_num IS NOT NULL
    WINDOW visit AS (PARTITION BY carre_numnat, survey_date, point_num)
    QUALIFY group_size > 1
)
SELECT d.*, count(DISTINCT o.codesp_euring) AS species,
       count(DISTINCT f.codesp_euring) AS shared_species, sum(nombre)::BIGINT AS birds
FROM doubles d
LEFT JOIN stored_observations o ON o.id_releve = d.id
LEFT JOIN (SELECT DISTINCT id_releve, codesp_euring FROM stored_observations) f
    ON f.id_releve = first_id AND f.codesp_euring = o.codesp_euring
GROUP BY ALL
