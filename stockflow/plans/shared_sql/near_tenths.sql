CASE
    WHEN abs($value * 10 - floor($value * 10) - 0.5) <= 1e-6 THEN round($value * 5) * 2
    ELSE round($value * 10)
END::DECIMAL(20, 0) * 0.1
