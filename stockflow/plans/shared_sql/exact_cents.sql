CASE WHEN abs($value * 100) % 1 = 0.5 THEN round($value * 0.5, 2) * 2 ELSE round($value, 2) END
