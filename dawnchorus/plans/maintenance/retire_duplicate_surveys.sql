WITH doubles AS (
    SELECT id AS id_releve, min(id) OVER visit AS survivor FROM stored_surveys
    WHERE source_bdd LIKE 'vn%' AND carre_numnat IS NOT NULL AND survey_date IS NOT NULL
      AND point_num IS NOT NULL
    WINDOW visit AS (PARTITION BY carre_numnat, survey_date, point_num)
),
counted AS (
    SELECT *, coalesce('code ' || codesp_euring, 'portal ' || vn_is_species, 'none') AS species,
           sum(if(nombre > 0, nombre, 0)) OVER (PARTITION BY id_releve, species) AS birds
    FROM stored_observations LEFT JOIN doubles USING (id_releve)
)
SELECT id, coalesce(survivor, c.id_releve) AS id_releve, c.id_releve AS old_releve,
       * EXCLUDE (id, id_releve, survivor, species, birds)
FROM counted c
QUALIFY survivor IS NULL OR old_releve = first_value(c.id_releve)
    OVER (PARTITION BY survivor, species ORDER BY birds DESC, c.id_releve)
