"""Column lists, schemas and constants shared across the library.

An *instrument* is identified by source, asset type and symbol, because one symbol can be both a stock and a
future. A *series* is an instrument at one bar type. All timestamps are timezone-naive (``timestamp_ntz``).
"""

INSTRUMENT_COLUMNS = ["source", "asset_type", "symbol"]
SERIES_KEY = [*INSTRUMENT_COLUMNS, "bar_type"]
BAR_KEY = [*SERIES_KEY, "ts"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
OHLCV = [*PRICE_COLUMNS, "volume"]
BAR_COLUMNS = [*BAR_KEY, *OHLCV]

INSTRUMENT_SCHEMA = "source string, asset_type string, symbol string"
OHLCV_SCHEMA = "open double, high double, low double, close double, volume double"
BAR_SCHEMA = f"{INSTRUMENT_SCHEMA}, bar_type string, ts timestamp_ntz, {OHLCV_SCHEMA}"
UNIVERSE_SCHEMA = f"{INSTRUMENT_SCHEMA}, menu_pos bigint, vendor_symbol string"

MIN_BAR = "min_bar"
HOUR_BAR = "hour_bar"
DAY_BAR = "day_bar"
BAR_TYPES = (MIN_BAR, HOUR_BAR, DAY_BAR)

ZIP_EXCHANGE = "zip_exchange"
GZIP_EXCHANGE = "gzip_exchange"
FUTURES_ADJUSTED = "futures_adjusted"
FUTURES_UNADJUSTED = "futures_unadjusted"
BROKER = "broker"
DAILY_VENDOR = "daily_vendor"
EXCHANGES = (ZIP_EXCHANGE, GZIP_EXCHANGE)
SOURCES = (*EXCHANGES, FUTURES_ADJUSTED, FUTURES_UNADJUSTED, BROKER, DAILY_VENDOR)


def check_bar_type(bar_type: str) -> str:
    """Return ``bar_type``, or raise ``ValueError`` if it is not a known granularity."""
    if bar_type not in BAR_TYPES:
        raise ValueError(
            f"unknown bar type {bar_type!r}; expected one of {', '.join(BAR_TYPES)}"
        )
    return bar_type
