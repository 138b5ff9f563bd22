SELECT game_id, quota, min(resource_no) AS resource_no
FROM game_resources, (VALUES ('food', '%ALI%'), ('energy', '%ENERG%')) AS quotas(quota, pattern)
WHERE kind = 'consumo' AND upper(name) LIKE pattern GROUP BY ALL
