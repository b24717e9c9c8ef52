-- Onboarding risk points, level and suggested limit per merchant application.
WITH s AS (
  SELECT application_id, merchant_id,
    CASE WHEN years_in_operation < 1 THEN 15 WHEN years_in_operation < 3 THEN 10 ELSE 0 END
    + CASE WHEN list_bool_or(list_transform(['gambling', 'casino', 'betting', 'cryptocurrency', 'crypto', 'bitcoin', 'adult entertainment',
                'forex', 'money transfer', 'remittance', 'precious metals', 'jewelry', 'arms', 'weapons', 'tobacco', 'cannabis', 'pawn shop',
                'cash intensive business', 'money service business'], lambda t: contains(lower(industry), t))) THEN 30
           WHEN list_bool_or(list_transform(['real estate', 'car dealer', 'art dealer', 'nonprofit', 'charity', 'travel agency',
                'import export', 'consulting'], lambda t: contains(lower(industry), t))) THEN 15 ELSE 0 END
    + CASE WHEN ownership_verified = false THEN 20 ELSE 0 END
    + CASE WHEN business_registered IS NULL OR business_registered = false THEN 30 ELSE 0 END
    + CASE WHEN monthly_transaction_limit > 1000000 THEN 15 ELSE 0 END
    + CASE WHEN trim(lower(country)) IN ('iran', 'north korea', 'myanmar', 'afghanistan', 'syria', 'yemen') THEN 25
           WHEN trim(lower(country)) IN ('cayman islands', 'panama', 'uae', 'philippines') THEN 15 ELSE 0 END AS risk_score
  FROM merchant_applications)
SELECT application_id, merchant_id, CAST(risk_score AS INTEGER) AS risk_score,
  CASE WHEN risk_score >= 60 THEN 'HIGH' WHEN risk_score >= 40 THEN 'MEDIUM' WHEN risk_score >= 20 THEN 'LOW' ELSE 'VERY_LOW' END AS risk_level,
  CASE WHEN risk_score >= 60 THEN 10000 WHEN risk_score >= 40 THEN 50000 WHEN risk_score >= 20 THEN 100000 ELSE 500000 END AS suggested_limit
FROM s
