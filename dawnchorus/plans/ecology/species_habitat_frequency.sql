WITH present AS (SELECT DISTINCT id, p_milieu, codesp_euring FROM detections
    WHERE p_milieu IS NOT NULL)
SELECT s.codesp_euring, c.p_milieu, surveys, count(p.id) AS surveys_present,
       surveys_present / surveys AS frequency, frequency / overall AS affinity
FROM (SELECT p_milieu, count(*) AS surveys FROM stored_surveys WHERE p_milieu IS NOT NULL
    GROUP BY ALL) c
JOIN (SELECT codesp_euring, count(*) / (SELECT count(p_milieu) FROM stored_surveys) AS overall
      FROM present GROUP BY codesp_euring) s ON true
LEFT JOIN present p ON p.p_milieu = c.p_milieu AND p.codesp_euring = s.codesp_euring
GROUP BY s.codesp_euring, c.p_milieu, surveys, overall
