-- Relations that the cross-check statements share. Payloads from the landing tables have a null
-- seq; those from the change feed carry their event's.
WITH
shapes AS (
    SELECT ' *[+-]?[0-9]+ *' AS whole,
           ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS decimals,
           ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *' AS calendar,
           ' *([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])? *' AS clock
),
feed AS (SELECT DISTINCT * FROM landing_changes),
entries AS (
    SELECT * FROM code_lists WHERE code_vn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code_vn ORDER BY id) = 1
),
species_entries AS (
    SELECT vn_id_species, code_euring FROM species_codes WHERE ref_tax
    QUALIFY row_number() OVER (PARTITION BY vn_id_species ORDER BY id) = 1
),
observer_accounts AS (
    SELECT if((item ->> 'id_universal') SIMILAR TO whole,
              try_cast(item ->> 'id_universal' AS BIGINT), NULL) AS observer_id,
           coalesce((item ->> 'name') || ' ' || (item ->> 'surname'),
                    item ->> 'name', item ->> 'surname') AS full_name,
           item ->> 'email' AS email
    FROM observers_json, shapes
),
observer_names AS (
    SELECT observer_id, min(full_name) AS observateur FROM observer_accounts GROUP BY ALL
),
tiles AS (
    SELECT * FROM dem_tiles
    QUALIFY row_number() OVER (PARTITION BY tile_col, tile_row ORDER BY rid) = 1
),
form_texts AS (
    SELECT *,
           item ->> '$.id_form_universal' AS form_key,
           item ->> '$."@uid"' AS uid,
           item ->> '$.date_start' AS date_start,
           item ->> '$.time_start' AS time_start,
           item ->> '$.lon' AS lon,
           item ->> '$.lat' AS lat,
           item ->> '$.protocol.protocol_name' AS protocol_name,
           item ->> '$.protocol.site_code' AS site_code,
           item ->> '$.protocol.sequence_number' AS sequence_number,
           item ->> '$.protocol.visit_number' AS visit_number
    FROM (SELECT NULL::BIGINT AS seq, site, id, item FROM forms_json
          UNION ALL SELECT seq, site, id, item FROM feed WHERE kind = 'form')
),
form_readings AS (
    SELECT form_texts.*,
           if(date_start SIMILAR TO calendar AND trim(date_start) >= '0001',
              try_cast(date_start AS DATE), NULL) AS survey_date,
           if(time_start SIMILAR TO clock, try_cast(trim(time_start) AS TIME)::TEXT, NULL) AS heure,
           if(uid SIMILAR TO whole, try_cast(uid AS BIGINT), NULL) AS observer_id,
           if(lon SIMILAR TO decimals AND abs(try_cast(lon AS DOUBLE)) <= 180,
              try_cast(lon AS DOUBLE), NULL) AS east,
           if(lat SIMILAR TO decimals AND abs(try_cast(lat AS DOUBLE)) < 90,
              try_cast(lat AS DOUBLE), NULL) AS north,
           if(sequence_number SIMILAR TO whole, try_cast(sequence_number AS INT), NULL)
               AS point_num,
           if(visit_number SIMILAR TO whole, try_cast(visit_number AS INT), NULL) AS visit,
           if(protocol_name LIKE 'STOC_EPS' AND site_code SIMILAR TO whole,
              try_cast(site_code AS BIGINT), NULL) AS carre_numnat
    FROM form_texts, shapes
),
all_forms AS (
    SELECT *,
           list_filter([
               {'field': 'id_form_universal', 'raw_value': NULL, 'failed': form_key IS NULL},
               {'field': 'date_start', 'raw_value': date_start, 'failed': survey_date IS NULL},
               {'field': 'time_start', 'raw_value': time_start, 'failed': heure IS NULL},
               {'field': '@uid', 'raw_value': uid, 'failed': observer_id IS NULL},
               {'field': 'lon', 'raw_value': lon, 'failed': east IS NULL},
               {'field': 'lat', 'raw_value': lat, 'failed': north IS NULL},
               {'field': 'sequence_number', 'raw_value': sequence_number,
                'failed': point_num IS NULL},
               {'field': 'visit_number', 'raw_value': visit_number, 'failed': visit IS NULL},
               {'field': 'site_code', 'raw_value': site_code,
                'failed': protocol_name LIKE 'STOC_EPS' AND carre_numnat IS NULL}
           ], lambda f: f.failed AND (f.raw_value IS NOT NULL OR f.field = 'id_form_universal'))
               AS faults,
           -- Lambert-93 from its published constants: eccentricity, exponent, scale and pole.
           11754255.426096 * exp(-0.7256077650532670 * (
               atanh(sin(radians(north)))
               - 0.08181919104281579 * atanh(0.08181919104281579 * sin(radians(north))))) AS radius,
           700000 + radius * sin(0.7256077650532670 * radians(east - 3)) AS x,
           12655612.049876 - radius * cos(0.7256077650532670 * radians(east - 3)) AS y,
           floor(x / 50) AS cell_col,
           floor((7200000 - y) / 50) AS cell_row
    FROM form_readings
),
placed_forms AS (
    SELECT f.*,
           try_cast(round_even(cells[(32 * (cell_row - 32 * tile_row)
                                      + cell_col - 32 * tile_col + 1)::INT], 0) AS INT) AS altitude
    FROM all_forms f
    LEFT JOIN tiles ON tile_col = floor(cell_col / 32) AND tile_row = floor(cell_row / 32)
),
forms AS (SELECT * FROM all_forms WHERE seq IS NULL),
winning_forms AS (
    SELECT * FROM forms WHERE protocol_name LIKE 'STOC_%' AND len(faults) = 0
    QUALIFY row_number() OVER (PARTITION BY form_key ORDER BY site DESC, id DESC) = 1
),
form_slots AS (
    SELECT seq, site, id, protocol_name, slot,
           item ->> (if(slot LIKE 'stoc%', '$.protocol.', '$.protocol.habitat.') || slot) AS code_vn
    FROM form_texts,
         unnest(['stoc_cloud', 'stoc_rain', 'stoc_wind', 'stoc_visibility',
                 'hp1', 'hp2', 'hp3A', 'hp3B', 'hp4A', 'hp4B',
                 'hs1', 'hs2', 'hs3A', 'hs3B', 'hs4A', 'hs4B']) AS slots(slot)
    WHERE code_vn IS NOT NULL
),
form_codes AS (
    SELECT seq, site, s.id,
           map_from_entries(list((slot, code))) AS codes,
           map_from_entries(list((slot, if(code SIMILAR TO whole, try_cast(code AS INT), NULL))))
               AS grades
    FROM form_slots s JOIN entries USING (code_vn), shapes
    GROUP BY ALL
),
form_surveys AS (
    SELECT f.seq, f.id AS form_id, form_key AS source_id_universal, survey_date, heure, observateur,
           carre_numnat, point_num, if(protocol_name LIKE 'STOC_SITES', site_code, NULL)
               AS site_name,
           altitude,
           grades['stoc_cloud'] AS nuage, grades['stoc_rain'] AS pluie,
           grades['stoc_wind'] AS vent, grades['stoc_visibility'] AS visibilite,
           codes['hp1'] AS p_milieu, codes['hp2'] AS p_type, codes['hp3A'] AS p_cat1,
           codes['hp3B'] AS p_cat2, codes['hp4A'] AS p_ss_cat1, codes['hp4B'] AS p_ss_cat2,
           codes['hs1'] AS s_milieu, codes['hs2'] AS s_type, codes['hs3A'] AS s_cat1,
           codes['hs3B'] AS s_cat2, codes['hs4A'] AS s_ss_cat1, codes['hs4B'] AS s_ss_cat2,
           protocol_name LIKE 'STOC_SITES' AS site, visit::TEXT AS passage_mnhn,
           f.site AS source_bdd,
           if(json_exists(item, '$.protocol.stoc_transport'), 'Transect', NULL) AS type_eps, x, y
    FROM placed_forms f
    LEFT JOIN observer_names USING (observer_id)
    LEFT JOIN form_codes c ON c.seq IS NOT DISTINCT FROM f.seq AND c.site = f.site AND c.id = f.id
    WHERE protocol_name LIKE 'STOC_%' AND len(faults) = 0
),
loaded_surveys AS (
    SELECT * EXCLUDE (seq, form_id) FROM form_surveys WHERE seq IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_id_universal ORDER BY source_bdd DESC, form_id DESC) = 1
),
observation_texts AS (
    SELECT seq, site, id, item, id_form_universal AS form_key,
           if(update_ts BETWEEN -62135596800 AND 253402300799,
              make_timestamp(update_ts * 1000000), NULL) AS updated_at,
           item ->> '$.species."@id"' AS species_text,
           if(species_text SIMILAR TO whole, try_cast(species_text AS BIGINT), NULL)
               AS vn_is_species,
           item ->> '$.observers[0].id_universal' AS id_universal,
           if((item ->> '$.observers[0].precision') LIKE 'transect%', 'Transect', 'Point')
               AS implied_type,
           if((item ->> '$.observers[0]') IS NULL, NULL,
           json_exists(item, '$.observers[0].protocol'))
               AS has_protocol,
           coalesce(json_type(item, '$.observers[0].details') != 'ARRAY', false) AS bad_details,
           list_transform(
               if(bad_details, [], coalesce(json_extract(item, '$.observers[0].details[*]'), [])),
               lambda d, n: {
                   'detail_pos': (n - 1)::INT, 'text': d::TEXT, 'distance_code': d ->> '$.distance',
                   'count_text': d ->> '$.count',
                   'nombre': if((d ->> '$.count') SIMILAR TO whole,
                                try_cast(d ->> '$.count' AS INT), NULL)
               }) AS details
    FROM (SELECT NULL::BIGINT AS seq, site, id, item, id_form_universal, update_ts
          FROM observations_json
          UNION ALL
          SELECT seq, site, id, item, id_form_universal, update_ts
          FROM feed WHERE kind = 'observation'), shapes
),
all_observations AS (
    SELECT o.*, code_euring AS codesp_euring,
           species_text IS NOT NULL AND vn_is_species IS NULL AS bad_species,
           list_filter(details, lambda d: d.count_text IS NOT NULL AND d.nombre IS NULL)
               AS bad_counts,
           NOT bad_species AND NOT bad_details AND len(bad_counts) = 0 AS is_valid
    FROM observation_texts o LEFT JOIN species_entries ON vn_id_species = vn_is_species
),
observations AS (SELECT * FROM all_observations WHERE seq IS NULL),
detail_rows AS (
    SELECT seq, coalesce(d.detail_pos, 0) AS detail_pos, form_key, codesp_euring, vn_is_species,
           d.nombre, libelle AS distance, d.text AS details, site AS source_bdd, o.id AS source_id,
           id_universal AS source_id_universal, updated_at AS update_ts
    FROM (SELECT *, unnest(if(len(details) = 0, [NULL], details)) AS d
          FROM all_observations WHERE is_valid) o
    LEFT JOIN entries ON code_vn = d.distance_code
),
loaded_rows AS (
    SELECT * EXCLUDE (seq) FROM detail_rows
    WHERE seq IS NULL AND form_key IN (SELECT form_key FROM winning_forms)
),
detections AS (
    SELECT s.*, year(survey_date)::INT AS survey_year, codesp_euring, nombre, distance
    FROM stored_observations o JOIN stored_surveys s ON s.id = id_releve
    WHERE codesp_euring IS NOT NULL AND nombre > 0
),
point_years AS (
    SELECT DISTINCT carre_numnat, point_num, year(survey_date)::INT AS survey_year
    FROM stored_surveys
    WHERE carre_numnat IS NOT NULL AND point_num IS NOT NULL AND survey_date IS NOT NULL
),
point_counts AS (
    SELECT carre_numnat, point_num, survey_year, codesp_euring, max(birds) AS birds
    FROM (SELECT id, carre_numnat, point_num, survey_year, codesp_euring, sum(nombre) AS birds
          FROM detections JOIN point_years USING (carre_numnat, point_num, survey_year)
          GROUP BY ALL)
    GROUP BY ALL
),
checked_squares AS (
    SELECT *, CASE
        WHEN geom IS NULL OR len(geom) = 0 THEN 'no_geometry'
        WHEN list_bool_or(list_transform(geom, lambda r: r IS NULL OR len(r) < 4
                 OR len(list_filter(r, lambda p: p.x IS NULL OR p.y IS NULL)) > 0
                 OR r[1] != r[-1])) THEN 'bad_ring'
        WHEN EXISTS (FROM grid_squares e WHERE e.numnat = g.numnat AND e.id < g.id)
            THEN 'repeated_number'
        ELSE 'ok' END AS status
    FROM grid_squares g
),
square_edges AS (
    SELECT id, numnat, ring_no, ring[n].x AS x1, ring[n].y AS y1,
           ring[n + 1].x AS x2, ring[n + 1].y AS y2
    FROM (SELECT *, unnest(range(1, len(ring))) AS n
          FROM (SELECT id, numnat, unnest(geom) AS ring, generate_subscripts(geom, 1) AS ring_no
                FROM checked_squares WHERE status = 'ok'))
)
