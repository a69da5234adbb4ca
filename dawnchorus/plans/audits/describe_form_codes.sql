SELECT site, s.id, slot, code_vn, type_code, principal, colonne, code, libelle
FROM form_slots s LEFT JOIN entries USING (code_vn)
WHERE seq IS NULL AND protocol_name LIKE 'STOC_%'
