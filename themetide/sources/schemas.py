"""Table schemas. Tickers are always strings to preserve leading zeros."""

PRICE_BARS = (
    "delivery_id bigint, ticker string, trade_date date, open_price bigint, high_price bigint, low_price bigint,"
    " close_price bigint, volume bigint, received_at timestamp_ntz"
)
INVESTOR_FLOWS = (
    "delivery_id bigint, ticker string, trade_date date, institution bigint, foreigner bigint, other_corp bigint,"
    " individual bigint, received_at timestamp_ntz"
)
VENDOR_RESPONSES = "response_id bigint, ticker string, dataset string, fetched_at timestamp_ntz, error_text string, payload string"
LISTINGS = "list_date date, market string, ticker string"
WATCHLIST = "list_pos bigint, ticker string"
SECURITY_NAMES = "ticker string, issuer_name string"
THEME_MEMBERS = "ticker string, cluster_id bigint"
INPUT_TABLES = {
    "price_bars": PRICE_BARS,
    "investor_flows": INVESTOR_FLOWS,
    "vendor_responses": VENDOR_RESPONSES,
    "listings": LISTINGS,
    "watchlist": WATCHLIST,
    "security_names": SECURITY_NAMES,
    "theme_members": THEME_MEMBERS,
}

QUARANTINE = f"{VENDOR_RESPONSES}, reason string, bad_lines bigint"
SIGNALS = (
    "cluster_id bigint, trade_date date, volume_surge double, trading_value_surge double, net_institutional double,"
    " cluster_return double, energy_signal boolean, quality_signal boolean, combined_signal boolean"
)

# The vendor's two datasets and their Korean source column names.
BARS_DATASET = "ohlcv"
FLOWS_DATASET = "investor"
DATE_HEADING = "날짜"
VENDOR_HEADINGS = {
    BARS_DATASET: {
        "open_price": "시가",
        "high_price": "고가",
        "low_price": "저가",
        "close_price": "종가",
        "volume": "거래량",
    },
    FLOWS_DATASET: {
        "institution": "기관합계",
        "foreigner": "외국인합계",
        "other_corp": "기타법인",
        "individual": "개인",
    },
}
DATASETS = tuple(VENDOR_HEADINGS)
BAR_VALUES = tuple(VENDOR_HEADINGS[BARS_DATASET])
INVESTOR_CLASSES = tuple(VENDOR_HEADINGS[FLOWS_DATASET])
