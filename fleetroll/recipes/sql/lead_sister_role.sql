SELECT * FROM (${register_roles})
