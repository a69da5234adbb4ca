WITH RECURSIVE centres AS (
    SELECT numnat, x_coord AS x, y_coord AS y FROM grid_squares
    QUALIFY row_number() OVER (PARTITION BY numnat ORDER BY id) = 1
),
occupied AS (
    SELECT DISTINCT codesp_euring, numnat, x, y FROM detections
    JOIN centres ON numnat = carre_numnat
    WHERE x IS NOT NULL AND y IS NOT NULL
),
links AS (
    SELECT codesp_euring, a.numnat AS a, b.numnat AS b
    FROM occupied a JOIN occupied b USING (codesp_euring)
    WHERE abs(a.x - b.x) <= 2000 AND abs(a.y - b.y) <= 2000
),
reached(codesp_euring, carre_numnat, other) AS (
    SELECT codesp_euring, numnat, numnat FROM occupied
    UNION
    SELECT r.codesp_euring, carre_numnat, b
    FROM reached r JOIN links l ON l.codesp_euring = r.codesp_euring AND a = other
)
SELECT codesp_euring, carre_numnat, min(other) AS patch_id, count(*) AS patch_squares
FROM reached GROUP BY ALL
