WITH deletes AS (
    SELECT form_key, min(seq) AS delete_seq FROM form_texts JOIN feed USING (seq)
    WHERE op = 'D' AND protocol_name LIKE 'STOC_%' GROUP BY ALL
)
SELECT s.id, s.source_id_universal, s.source_bdd, delete_seq,
       count(o.id) AS removed_rows, sum(nombre)::BIGINT AS removed_birds
FROM stored_surveys s
JOIN deletes ON form_key = s.source_id_universal
LEFT JOIN stored_observations o ON id_releve = s.id
GROUP BY ALL
