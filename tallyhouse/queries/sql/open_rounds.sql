SELECT game_id, round_id, round_no FROM rounds
QUALIFY round_no = max(round_no) OVER (PARTITION BY game_id) AND ended_at IS NULL
