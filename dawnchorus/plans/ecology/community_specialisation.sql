WITH classes AS (
    SELECT p_milieu, count(*) AS surveys FROM stored_surveys WHERE p_milieu IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT p_milieu, codesp_euring, sum(nombre) AS birds
    FROM detections WHERE p_milieu IS NOT NULL GROUP BY ALL
), ratings AS (
    SELECT codesp_euring,
           stddev_pop(coalesce(birds, 0) / surveys) / avg(coalesce(birds, 0) / surveys) AS rating
    FROM classes CROSS JOIN (SELECT DISTINCT codesp_euring FROM totals)
    LEFT JOIN totals USING (p_milieu, codesp_euring)
    GROUP BY ALL
), yearly AS (
    SELECT carre_numnat, survey_year, count(DISTINCT codesp_euring) AS species,
           sum(c.birds)::BIGINT AS birds, sum(c.birds * rating) / sum(c.birds) AS community_index
    FROM point_counts c JOIN ratings USING (codesp_euring)
    GROUP BY ALL
)
SELECT *, min(survey_year) OVER square AS base_year,
       arg_min(community_index, survey_year) OVER square AS base_index
FROM yearly
WINDOW square AS (PARTITION BY carre_numnat)
