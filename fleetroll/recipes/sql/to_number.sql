SELECT row_id, fee FROM (${stripped_sheet})
