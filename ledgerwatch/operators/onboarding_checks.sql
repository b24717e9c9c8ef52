-- Risk factors, required checks and recommendation per merchant application.
WITH f AS (
  SELECT application_id,
    CASE WHEN years_in_operation < 1 THEN 'new_business' WHEN years_in_operation < 3 THEN 'young_business' END AS age,
    CASE WHEN list_bool_or(list_transform(['gambling', 'casino', 'betting', 'cryptocurrency', 'crypto', 'bitcoin', 'adult entertainment', 'forex', 'money transfer', 'remittance', 'precious metals', 'jewelry', 'arms', 'weapons', 'tobacco', 'cannabis', 'pawn shop', 'cash intensive business', 'money service business'], lambda t: contains(lower(industry), t))) THEN 'high_risk_industry'
         WHEN list_bool_or(list_transform(['real estate', 'car dealer', 'art dealer', 'nonprofit', 'charity', 'travel agency', 'import export', 'consulting'], lambda t: contains(lower(industry), t))) THEN 'medium_risk_industry' END AS industry,
    CASE WHEN ownership_verified = false THEN 'ownership_not_verified' END AS ownership,
    CASE WHEN business_registered IS NOT true THEN 'not_registered' END AS registration,
    CASE WHEN monthly_transaction_limit > 1000000 THEN 'high_limit' END AS high_limit,
    CASE WHEN trim(lower(country)) IN ('iran', 'north korea', 'myanmar', 'afghanistan', 'syria', 'yemen') THEN 'high_risk_country'
         WHEN trim(lower(country)) IN ('cayman islands', 'panama', 'uae', 'philippines') THEN 'monitored_country' END AS jurisdiction
  FROM merchant_applications),
p(code, points) AS (VALUES ('new_business', 15), ('young_business', 10), ('high_risk_industry', 30), ('medium_risk_industry', 15), ('ownership_not_verified', 20),
                           ('not_registered', 30), ('high_limit', 15), ('high_risk_country', 25), ('monitored_country', 15)),
s AS (SELECT f.*, (SELECT coalesce(sum(points), 0) FROM p WHERE code IN (age, industry, ownership, registration, high_limit, jurisdiction)) AS score FROM f)
SELECT application_id, list_filter([age, industry, ownership, registration, high_limit, jurisdiction], lambda x: x IS NOT NULL) AS risk_factors,
  list_filter([CASE WHEN ownership IS NOT NULL THEN 'ownership' END, CASE WHEN registration IS NOT NULL THEN 'registration' END,
               CASE WHEN industry IS NOT NULL THEN 'industry' END, CASE WHEN jurisdiction IS NOT NULL THEN 'jurisdiction' END], lambda x: x IS NOT NULL) AS required_checks,
  CASE WHEN score >= 60 THEN 'reject' WHEN score >= 40 THEN 'approve_with_lower_limit' WHEN score >= 20 THEN 'approve_with_monitoring' ELSE 'approve' END AS recommendation
FROM s
