SELECT imo_no::INTEGER AS imo_no, ship_name, lbp::VARCHAR::DECIMAL(10, 2) AS lbp,
       gt::INTEGER AS gt, dwt::INTEGER AS dwt
FROM ship_register
WHERE least(imo_no, gt, dwt) >= -2147483648 AND greatest(imo_no, gt, dwt) <= 2147483647
  AND coalesce(length(ship_name), 0) <= 255 AND coalesce(abs(lbp), 0) < 99999999.995
