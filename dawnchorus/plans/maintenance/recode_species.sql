SELECT o.id, vn_is_species, codesp_euring AS old_code,
       coalesce(code_euring, codesp_euring) AS codesp_euring,
       CASE WHEN vn_is_species IS NULL THEN 'no_portal_id' WHEN code_euring IS NULL THEN 'unmapped'
            WHEN old_code IS NULL THEN 'filled' WHEN old_code != code_euring THEN 'changed'
            ELSE 'same' END AS outcome
FROM stored_observations o LEFT JOIN (
    FROM species_codes WHERE ref_tax QUALIFY id = min(id) OVER (PARTITION BY vn_id_species)
) ON vn_id_species = vn_is_species
