SELECT id_gare, floor((latitude + 90) * 2) / 2 - 90 AS south_latitude,
       floor((longitude + 180) * 2) / 2 - 180 AS west_longitude
FROM ${finite_stations}
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
