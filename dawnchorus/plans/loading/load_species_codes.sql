WITH flagged AS (
    SELECT *,
           vn_id_species IS NOT NULL AND NOT EXISTS (
               FROM species_codes o
               WHERE o.vn_id_species = s.vn_id_species AND (o.ref_tax OR o.id < s.id)) AS derived
    FROM species_codes s
)
SELECT * REPLACE (if(derived, true, ref_tax) AS ref_tax),
       (SELECT count(DISTINCT code_euring) FROM flagged o
        WHERE o.vn_id_species = f.vn_id_species AND (o.ref_tax OR o.derived)) > 1 AS ambiguous
FROM flagged f
