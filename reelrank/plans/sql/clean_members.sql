WITH c AS (
  SELECT member_id,
         CAST(CASE WHEN age BETWEEN 1 AND 100 THEN age END AS INTEGER) AS age,
         CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) END AS gender,
         CASE WHEN occupation IS NULL THEN NULL
              WHEN lower(trim(occupation)) IN (SELECT occupation FROM occupations) THEN lower(trim(occupation))
              ELSE 'other' END AS occupation,
         nullif(trim(zip_code), '') AS zip_code
  FROM members)
SELECT *, (age IS NOT NULL AND gender IS NOT NULL AND occupation IS NOT NULL AND zip_code IS NOT NULL) AS complete FROM c
