WITH rings AS (
    SELECT id, ring_no, abs(sum((x2 - x1) * (y1 + y2))) / 2 AS enclosed,
           sum(sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)) AS around,
           min(x1) AS west, min(y1) AS south, max(x1) AS east, max(y1) AS north
    FROM square_edges GROUP BY ALL
)
SELECT id, numnat, status,
       sum(if(ring_no = 1, enclosed, -enclosed)) AS measured_area,
       sum(around) AS measured_perimeter,
       arg_min(west, ring_no) AS x_min, arg_min(south, ring_no) AS y_min,
       arg_min(east, ring_no) AS x_max, arg_min(north, ring_no) AS y_max
FROM checked_squares LEFT JOIN rings USING (id)
GROUP BY ALL
