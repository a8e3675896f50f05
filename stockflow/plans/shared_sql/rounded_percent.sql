sign(part) * sign(whole)
    * ((2000 * abs(part * 100)::HUGEINT + abs(whole * 100)::HUGEINT)
        // nullif(2 * abs(whole * 100)::HUGEINT, 0)) / 10
