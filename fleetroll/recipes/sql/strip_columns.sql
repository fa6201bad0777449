SELECT * EXCLUDE (fee) FROM (${stripped_sheet})
