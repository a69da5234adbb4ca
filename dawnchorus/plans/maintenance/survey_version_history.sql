SELECT form_key, seq AS from_seq, lead(seq) OVER life AS to_seq,
       (count(*) FILTER (op != 'D') OVER life)::INT AS version_no,
       landed_ts AS valid_from, lead(landed_ts) OVER life AS valid_to,
       lead(op) OVER life AS ended_by,
       feed.site AS source_bdd, survey_date, point_num, visit AS visit_number
FROM all_forms JOIN feed USING (seq)
WHERE protocol_name LIKE 'STOC_%' AND form_key IS NOT NULL AND (op = 'D' OR len(faults) = 0)
WINDOW life AS (PARTITION BY form_key ORDER BY seq)
QUALIFY op != 'D'
