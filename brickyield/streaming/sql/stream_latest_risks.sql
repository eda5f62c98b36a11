SELECT
    code_insee,
    coalesce(risque_inondation, false) AS risque_inondation,
    coalesce(risque_industriel, false) AS risque_industriel,
    coalesce(risque_sismique, 0) AS risque_sismique,
    msg_offset AS last_offset,
    count(*) OVER (PARTITION BY code_insee) AS n_messages
FROM message_records
WHERE topic = 'georisks' AND code_insee IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code_insee ORDER BY msg_offset DESC, msg_partition DESC) = 1
