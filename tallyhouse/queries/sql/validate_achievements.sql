SELECT DISTINCT seq, CASE WHEN status IS NULL THEN 'UNKNOWN_COUNTRY'
    WHEN replace(coalesce(reward, ''), ' ', '') = '' THEN 'EMPTY_REWARD' END AS reject_code
FROM requests LEFT JOIN countries USING (game_id, country_id) WHERE kind = 'award'
