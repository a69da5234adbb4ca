SELECT min(id) AS min_id, max(id) AS max_id FROM stored_surveys WHERE starts_with(source_bdd, 'vn')
