CASE
    WHEN abs($value * 100 - floor($value * 100) - 0.5) <= 1e-5 THEN round($value * 50) * 2
    ELSE round($value * 100)
END::DECIMAL(20, 0) * 0.01
