SELECT imo_no, glimo, group_size FROM (${register_roles})
