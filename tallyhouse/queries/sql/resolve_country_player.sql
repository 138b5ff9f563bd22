SELECT game_id, country_id, len(members) AS player_count,
    if(len(members) = 1, members[1].alias, NULL) AS alias,
    CASE len(members) WHEN 0 THEN 'NO_PLAYER' WHEN 1 THEN NULL ELSE 'SEVERAL_PLAYERS' END AS problem
FROM countries
