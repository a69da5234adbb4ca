WITH centres AS (
    SELECT numnat, x_coord AS x, y_coord AS y FROM grid_squares WHERE numnat IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY numnat) AND isfinite(x) AND isfinite(y)
),
nearby AS (
    SELECT a.numnat, carre_numnat, (pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) / 1e8 AS share,
           pow(1 - share, 2) AS weight, count(*) OVER (PARTITION BY a.numnat) AS neighbours,
           sum(weight * effort) OVER (PARTITION BY a.numnat) AS weighted_effort
    FROM centres a, centres b
    JOIN (SELECT carre_numnat, count(*) AS effort FROM point_years GROUP BY ALL)
        ON carre_numnat = b.numnat
    WHERE share < 1
)
SELECT numnat, codesp_euring, neighbours, count(DISTINCT carre_numnat) AS neighbours_present,
       sum(weight * birds / weighted_effort) AS birds_per_point
FROM nearby JOIN point_counts USING (carre_numnat)
GROUP BY ALL
