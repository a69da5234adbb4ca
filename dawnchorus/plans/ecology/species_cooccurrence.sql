WITH present AS (
    SELECT *, count(*) OVER (PARTITION BY codesp_euring) AS surveys
    FROM (SELECT DISTINCT id, codesp_euring FROM detections)
)
SELECT a.codesp_euring AS species_a, b.codesp_euring AS species_b, count(*) AS together,
       a.surveys AS surveys_a, b.surveys AS surveys_b,
       count(*) * (SELECT count(DISTINCT id) FROM present) / (a.surveys * b.surveys) AS lift
FROM present a JOIN present b ON a.id = b.id AND a.codesp_euring < b.codesp_euring
GROUP BY species_a, species_b, surveys_a, surveys_b
