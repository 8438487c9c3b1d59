"""Default dates for the standard planning period. Every job accepts them as parameters."""

from datetime import date

# Last day of the training period; later days are the test period.
CUTOFF = date(2022, 6, 30)

# Last day of the warm-up period, whose rows are only used to fill missing values and derive opening stock.
WARMUP_END = date(2021, 5, 31)

# Inclusive date range for which weather data is prepared.
WEATHER_START = date(2021, 6, 1)
WEATHER_END = date(2022, 9, 30)

# Country whose weather stations provide the weather data for stores.
COUNTRY = "US"
