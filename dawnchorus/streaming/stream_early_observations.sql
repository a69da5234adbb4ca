WITH first_forms AS (
    SELECT form_key, min(seq) AS form_seq, arg_min(landed_ts, seq) AS form_ts
    FROM form_texts JOIN feed USING (seq) WHERE op != 'D' GROUP BY ALL
)
SELECT e.seq, e.site, e.id, id_form_universal AS form_key, form_seq,
       floor((epoch_us(form_ts) - epoch_us(landed_ts)) / 1000)::BIGINT AS wait_ms
FROM feed e
LEFT JOIN first_forms ON first_forms.form_key = id_form_universal
WHERE kind = 'observation' AND op != 'D' AND id_form_universal IS NOT NULL
  AND (form_seq IS NULL OR form_seq > e.seq)
  AND NOT EXISTS (FROM forms WHERE forms.form_key = id_form_universal)
