SELECT trades.* EXCLUDE (legs), leg_no, unnest(leg),
    CASE leg.side WHEN 'origin' THEN origin_id WHEN 'destination' THEN destination_id END
        AS country_id,
    CASE leg.side WHEN 'origin' THEN destination_id WHEN 'destination' THEN origin_id END
        AS partner_id
FROM trades, unnest(legs) WITH ORDINALITY AS listed(leg, leg_no)
