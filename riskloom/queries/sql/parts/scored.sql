round(1 / (1 + exp(least(-margin::DOUBLE, 700))), 6)::DECIMAL(7, 6) AS score,
CASE WHEN score >= 0.15 THEN 'refuse' ELSE 'approve' END AS decision
