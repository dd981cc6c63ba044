"""Constants of the enrichment job.

They are defaults; every operator takes them as parameters.
"""

# Wall-clock zone of the marketplace's order event times.
LOCAL_TIMEZONE = "America/Sao_Paulo"

# Index whose close is attached to each purchase day.
MARKET_TICKER = "^GSPC"

# How far back an as-of lookup may reach for the last quote, in days.
MARKET_LOOKBACK_DAYS = 90

# Valid coordinate ranges, inclusive.
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)

# Weather is served on a grid of this many cells per degree.
WEATHER_CELLS_PER_DEGREE = 4

# Text tokens that CSV exports use for a missing value; a field equal to one of them is null.
MISSING_VALUE_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Text that replaces a missing place name after normalization.
MISSING_TEXT = "nan"

# Weather archive request defaults.
WEATHER_DAILY_MEASURES = ("temperature_2m_mean", "precipitation_sum")
FETCH_ATTEMPTS = 3
FETCH_RETRY_WAIT_SECONDS = 5.0
FETCH_TIMEOUT_SECONDS = 15.0
