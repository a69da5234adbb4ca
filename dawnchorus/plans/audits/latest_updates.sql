SELECT row_number() OVER (ORDER BY derniere_maj DESC NULLS FIRST, source_name, source_id_data,
                                   obs_date, date_an, place)::INT AS row_rank, *
FROM merged_observations QUALIFY row_rank <= 10
