SELECT manager_name, manager_country, area, ab + bv + cc + ir + kr + nk + ot + ri + vl + lr AS listed_class_rows
FROM (${crosstab_fixed})
