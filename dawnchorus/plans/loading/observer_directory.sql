SELECT item ->> '$.id_universal' AS id_universal, item ->> '$.name' AS nom,
       item ->> '$.surname' AS prenom, item ->> '$.email' AS email,
       item ->> '$.postcode' AS code_postal, item ->> '$.municipality' AS commune
FROM observers_json
GROUP BY ALL
