-- Every raw tick row with company = file name less one trailing '.csv'.
SELECT seq, regexp_replace(file_name, '\.csv$', '') AS company, timestamp, open, high, low, close, volume
FROM tick_bars
