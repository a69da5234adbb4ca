WITH totals AS (
    SELECT s.id, s.nuage, s.pluie, s.vent, s.visibilite,
           coalesce(sum(nombre), 0) AS birds, count(DISTINCT codesp_euring) AS species
    FROM stored_surveys s LEFT JOIN detections USING (id) GROUP BY ALL
)
SELECT factor, grade, count(*) AS surveys, avg(birds) AS mean_birds, avg(species) AS mean_species
FROM totals UNPIVOT INCLUDE NULLS (grade FOR factor IN (nuage, pluie, vent, visibilite))
GROUP BY ALL
