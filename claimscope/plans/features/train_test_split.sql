WITH drawn AS (
    SELECT claim_id, if(('0x' || md5('42:' || claim_id)[1:8])::BIGINT % 10000 < 8000, 'train', 'test') AS subset
    FROM claims
)
SELECT *, count(*) OVER (PARTITION BY subset) AS subset_claims FROM drawn
