SELECT claim_id, brand, claim_type,
       count(*) OVER stratum AS stratum_claims,
       count(*) OVER stratum / least(count(*) OVER stratum, 25) AS sample_weight
FROM claims
WINDOW stratum AS (PARTITION BY brand, claim_type)
QUALIFY row_number() OVER (PARTITION BY brand, claim_type ORDER BY md5('audit:' || claim_id), claim_id) <= 25
