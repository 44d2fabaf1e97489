SELECT DISTINCT station, latitude, longitude, 2 * 6367 * asin(least(1.0, sqrt(pow(sin(radians(58.4274 - latitude) / 2), 2) + cos(radians(latitude)) * cos(radians(58.4274)) * pow(sin(radians(14.826 - longitude) / 2), 2)))) AS km
FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
