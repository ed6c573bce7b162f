WITH notices AS (
    SELECT DISTINCT * FROM claim_notices
), both_sides AS (
    SELECT *, true AS in_book FROM claims UNION ALL BY NAME SELECT *, false AS in_book FROM notices
), entries AS (
    SELECT in_book,
           unnest(['brand', 'region', 'claim_type', 'store_age_years', 'is_weekend', 'is_winter']) AS feature,
           unnest([brand, region, claim_type, store_age_years::TEXT,
                   if(isodow(incident_date) >= 6, '1', '0'),
                   if(month(incident_date) IN (12, 1, 2, 3), '1', '0')]) AS value
    FROM both_sides
), shares AS (
    SELECT feature,
           count(*) FILTER (in_book) / (SELECT count(*) FROM claims) AS book,
           count(*) FILTER (NOT in_book) / (SELECT count(*) FROM notices) AS fresh
    FROM entries
    WHERE EXISTS (FROM claims) AND EXISTS (FROM notices)
    GROUP BY feature, value
)
SELECT feature,
       count(*) AS bins,
       sum((greatest(fresh, 0.0001) - greatest(book, 0.0001))
           * ln(greatest(fresh, 0.0001) / greatest(book, 0.0001))) AS psi,
       sum(if(book = 0, fresh, 0)) AS unseen_share
FROM shares
GROUP BY feature
