SELECT alias, sum(len(achievements))::BIGINT AS medals
FROM countries, unnest(list_distinct([m.alias FOR m IN members])) AS players(alias) GROUP BY ALL
