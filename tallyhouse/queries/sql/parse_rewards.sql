SELECT DISTINCT seq, item_no, item,
    regexp_full_match(item, '[0-9]{1,9}:-?[0-9]{1,9}(\.[0-9]{1,2})?') AS valid,
    if(valid, split_part(item, ':', 1), NULL)::BIGINT AS resource_no,
    if(valid, split_part(item, ':', 2), NULL)::DECIMAL(18, 2) AS qty
FROM requests,
    unnest(string_split(replace(reward, ' ', ''), ',')) WITH ORDINALITY AS pieces(item, item_no)
WHERE kind = 'award' AND contains(item, ':')
