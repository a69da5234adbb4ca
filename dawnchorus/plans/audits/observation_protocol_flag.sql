SELECT site, id, protocol_name, protocol_name SIMILAR TO '(?s)[sS][tT][oO][cC].[eE][pP][sS]'
       AS is_eps
FROM observations
LEFT JOIN (SELECT form_key, protocol_name FROM forms
           QUALIFY row_number() OVER (PARTITION BY form_key ORDER BY site DESC, id DESC) = 1)
    USING (form_key)
