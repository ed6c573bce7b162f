SELECT claim_id, store_id,
       (('0x' || md5('42:' || store_id)[1:8])::BIGINT % 10000)::INT AS bucket,
       CASE WHEN bucket < 5000 THEN 'control' WHEN bucket < 9000 THEN 'pilot' WHEN bucket >= 9000 THEN 'audit' END AS cohort
FROM claims
