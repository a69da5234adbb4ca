WITH rings AS (
    SELECT s.id, numnat, ring_no,
           count(*) FILTER ((y1 > geom.y) != (y2 > geom.y)
                            AND geom.x < x1 + (geom.y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
                                AS inside,
           bool_or((x2 - x1) * (geom.y - y1) = (y2 - y1) * (geom.x - x1)
                   AND geom.x BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND geom.y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
    FROM stored_surveys s, square_edges WHERE numnat IS NOT NULL GROUP BY ALL
),
covering AS (
    SELECT id, numnat FROM rings GROUP BY ALL
    HAVING bool_or(on_edge) OR bool_and(inside = (ring_no = 1))
)
SELECT id, carre_numnat,
       if(bool_or(numnat = carre_numnat), carre_numnat, min(numnat)) AS found_numnat,
       CASE WHEN any_value(geom.x + geom.y) IS NULL THEN 'no_position'
            WHEN found_numnat IS NULL THEN 'off_grid'
            WHEN carre_numnat IS NULL THEN 'undeclared'
            WHEN found_numnat = carre_numnat THEN 'agrees' ELSE 'differs' END AS status
FROM stored_surveys LEFT JOIN covering USING (id)
GROUP BY id, carre_numnat
