SELECT lr_no AS imo_no, ship_name, status,
       if(lr_no IN (SELECT r.imo_no
                    FROM ship_register r
                    JOIN ship_register sister ON sister.glimo = r.glimo AND sister.imo_no <> r.imo_no
                    JOIN fleet_list f ON f.lr_no = sister.imo_no AND f.status IS DISTINCT FROM 'Contract sent'),
          'Y', 'N') AS enrolled_sister
FROM fleet_list
