SELECT claim_id,
       month(incident_date)::INT AS incident_month,
       (dayofweek(incident_date) + 1)::INT AS day_of_week,
       if(isodow(incident_date) >= 6, 1, 0) AS is_weekend,
       if(month(incident_date) IN (12, 1, 2, 3), 1, 0) AS is_winter
FROM claims
