SELECT imo_no, glimo, dob, group_size, sister_role
FROM (${register_roles})
