SELECT DISTINCT station, date, time, value, quality FROM temperature_readings
