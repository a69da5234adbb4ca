SELECT *,
       id IN (SELECT id FROM entries) AS in_use,
       EXISTS (FROM code_lists o WHERE o.code_vn = c.code_vn AND o.code IS DISTINCT FROM c.code)
           AS conflicting
FROM code_lists c
