SELECT row_number() OVER (ORDER BY update_ts NULLS LAST, id)::INT AS row_rank, *
FROM stored_observations QUALIFY row_rank <= 20
