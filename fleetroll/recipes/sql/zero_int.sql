SELECT imo_no, coalesce(try_cast(trunc(lbp) AS BIGINT), 0) AS metres FROM ship_register
