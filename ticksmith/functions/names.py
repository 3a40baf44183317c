"""Metric and key names used as column names throughout the library."""

KEY = ["major_key", "minor_key"]

# Bar ("type 1") metrics, in output order.
BAR_DOUBLE = ["FIRST", "LAST", "MIN", "MAX", "SUM"]
BAR_LONG = ["DATA_POINT_COUNT", "FIRST_TIMESTAMP", "LAST_TIMESTAMP"]
BAR_METRICS = BAR_DOUBLE + BAR_LONG

# Trailing-frame ("type 2") indicators, in output order.
INDICATORS = [
    "SUM_MOVEMENT_COUNT",
    "SIMPLE_MOVING_AVERAGE",
    "EXPONENTIAL_MOVING_AVERAGE",
    "STANDARD_DEVIATION",
    "BB_UPPER_BAND_SMA",
    "BB_MIDDLE_BAND_SMA",
    "BB_BOTTOM_BAND_SMA",
    "BB_UPPER_BAND_EMA",
    "BB_MIDDLE_BAND_EMA",
    "BB_BOTTOM_BAND_EMA",
    "SUM_UP_MOVEMENT",
    "SUM_DOWN_MOVEMENT",
    "ABS_MOVING_AVERAGE_GAIN",
    "ABS_MOVING_AVERAGE_LOSS",
    "RELATIVE_STRENGTH",
    "RELATIVE_STRENGTH_INDICATOR",
    "LOG_RTN",
]
LONG_METRICS = set(BAR_LONG) | {"SUM_MOVEMENT_COUNT"}

BAR_FLAGS = ["has_gap_fill", "is_all_gap_fill"]
BOUNDS = ["window_start", "window_end"]

BAR_COLUMNS = KEY + BOUNDS + BAR_FLAGS + BAR_METRICS
METRIC_COLUMNS = BAR_COLUMNS + INDICATORS
ALL_METRICS = BAR_METRICS + INDICATORS

# Columns of the stored per-second metrics table after its three leading ones.
STORED_METRICS = [
    "MIN", "MAX", "FIRST", "LAST", "FIRST_TIMESTAMP", "LAST_TIMESTAMP",
    "DATA_POINT_COUNT", "SUM", "SUM_MOVEMENT_COUNT", "SUM_UP_MOVEMENT",
    "SUM_DOWN_MOVEMENT", "STANDARD_DEVIATION", "SIMPLE_MOVING_AVERAGE",
    "ABS_MOVING_AVERAGE_GAIN", "ABS_MOVING_AVERAGE_LOSS",
    "EXPONENTIAL_MOVING_AVERAGE", "LOG_RTN", "RELATIVE_STRENGTH",
    "RELATIVE_STRENGTH_INDICATOR", "BB_UPPER_BAND_SMA", "BB_MIDDLE_BAND_SMA",
    "BB_BOTTOM_BAND_SMA", "BB_UPPER_BAND_EMA", "BB_MIDDLE_BAND_EMA",
    "BB_BOTTOM_BAND_EMA",
]

# Features of the anomaly model, in name order.
MODEL_FEATURES = [
    "EXPONENTIAL_MOVING_AVERAGE",
    "LOG_RTN",
    "SIMPLE_MOVING_AVERAGE",
    "STANDARD_DEVIATION",
]
