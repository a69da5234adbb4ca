SELECT id, lag(id) OVER visits AS previous_id, carre_numnat, point_num, survey_date,
       sqrt((geom.x - lag(geom.x) OVER visits) ^ 2 + (geom.y - lag(geom.y) OVER visits) ^ 2)
           AS moved_m,
       lag(p_milieu) OVER visits AS previous_milieu, p_milieu
FROM stored_surveys
WHERE carre_numnat IS NOT NULL AND point_num IS NOT NULL AND survey_date IS NOT NULL
WINDOW visits AS (PARTITION BY carre_numnat, point_num ORDER BY survey_date, id)
QUALIFY moved_m > 100 OR previous_milieu != p_milieu
