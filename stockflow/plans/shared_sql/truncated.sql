trunc(TRY_CAST(${number_text: $value} AS DECIMAL(38, 24)))
