SELECT game_id, country_id, latest_checkpoint AS round_no,
    max(if(quota = 'food', streak, 0)) AS food_streak,
    max(if(quota = 'energy', streak, 0)) AS energy_streak, len(members) AS removed_count,
    coalesce(array_to_string(list_sort([m.alias FOR m IN members]), ','), '') AS removed_aliases
FROM ({{debt_streak}}) JOIN ({{classify_basic_resources}}) USING (game_id, resource_no)
JOIN countries USING (game_id, country_id)
GROUP BY game_id, country_id, latest_checkpoint, members HAVING max(streak) > 2
