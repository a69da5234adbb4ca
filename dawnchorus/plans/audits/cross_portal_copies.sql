SELECT site, id, id_universal, count(id_universal) OVER (PARTITION BY id_universal) AS copies,
       first_value(site) OVER newest_first AS kept_site,
       first_value(id) OVER newest_first AS kept_id
FROM observations JOIN observations_json USING (site, id)
WINDOW newest_first AS (
    PARTITION BY id_universal ORDER BY update_ts DESC NULLS LAST, site DESC, id DESC)
QUALIFY copies > 1 AND count(DISTINCT site) OVER (PARTITION BY id_universal) > 1
