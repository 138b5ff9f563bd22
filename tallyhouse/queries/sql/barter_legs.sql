SELECT DISTINCT seq, leg_no, game_id,
    if(leg_no IN (1, 4), r.country_id, destination_id) AS country_id,
    if(leg_no <= 2, give_resource_no, take_resource_no) AS resource_no,
    if(leg_no <= 2, give_qty, take_qty) AS qty, if(leg_no % 2 = 1, 'ENVIO', 'RECEPCION')
        AS direction
FROM requests r, range(1, 5) AS legs(leg_no)
WHERE kind = 'barter' AND game_id IS NOT NULL AND give_qty IS NOT NULL AND take_qty IS NOT NULL
    AND r.country_id != destination_id AND give_resource_no != take_resource_no
