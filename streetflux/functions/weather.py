"""Daily weather schema, lookup key rounding and weather code labels."""

from streetflux.functions.sql import double, text

# Daily fields of a weather response and their SQL types, in output order.
DAILY_FIELDS = {
    "weathercode": "INT",
    "temperature_2m_max": "DOUBLE",
    "temperature_2m_min": "DOUBLE",
    "apparent_temperature_max": "DOUBLE",
    "apparent_temperature_min": "DOUBLE",
    "sunrise": "STRING",
    "sunset": "STRING",
    "uv_index_max": "DOUBLE",
    "precipitation_sum": "DOUBLE",
    "precipitation_probability_max": "DOUBLE",
    "windspeed_10m_max": "DOUBLE",
    "windgusts_10m_max": "DOUBLE",
    "winddirection_10m_dominant": "DOUBLE",
    "time": "STRING",
}
WEATHER_MEASURES = tuple(
    name for name, sql_type in DAILY_FIELDS.items() if sql_type == "DOUBLE"
)
WEATHER_KEY = ("latitude_lookup", "longitude_lookup", "weather_date")

# Vietnamese descriptions of the WMO weather codes, and the fallback label for unknown codes.
WMO_LABELS = {
    0: "Trời quang, không mây",
    1: "Trời quang, ít mây thay đổi",
    2: "Trời quang, có mây rải rác",
    3: "Trời nhiều mây",
    45: "Sương mù",
    48: "Sương mù trắng xóa",
    51: "Mưa phùn nhẹ",
    53: "Mưa phùn vừa",
    55: "Mưa phùn dày",
    61: "Mưa nhẹ",
    63: "Mưa vừa",
    65: "Mưa to",
    71: "Tuyết rơi nhẹ",
    73: "Tuyết rơi vừa",
    75: "Tuyết rơi dày",
    80: "Mưa rào nhẹ",
    81: "Mưa rào vừa",
    82: "Mưa rào rất to",
    95: "Dông, có sấm sét",
    96: "Dông kèm mưa đá nhỏ",
    99: "Dông kèm mưa đá lớn",
}
UNKNOWN_CODE_LABEL = "Không có dữ liệu"


def weather_description(code: str) -> str:
    """Look up the label of a WMO code. Returns NULL only if the code is NULL."""
    labels = ", ".join(
        f"{wmo_code}, {text(label)}" for wmo_code, label in WMO_LABELS.items()
    )
    return f"if({code} IS NULL, NULL, coalesce(try_element_at(map({labels}), {code}), {text(UNKNOWN_CODE_LABEL)}))"


def round_coordinate(degrees: str) -> str:
    """Round degrees to four decimal places using the exact binary value, with ties to even.

    ``round`` and ``bround`` use the shortest decimal representation instead, which produces a different key for half
    of the coordinates whose fifth decimal is 5. This computes the exact rounding error of the multiplication by
    10,000 (Dekker 1971) and uses it to break apparent ties.
    """
    scaled = f"({degrees} * 1e4D)"
    split = f"({degrees} * {double(2.0**27 + 1)})"
    high = f"({split} - ({split} - {degrees}))"
    error = f"(({high} * 1e4D - {scaled}) + ({degrees} - {high}) * 1e4D)"
    correction = f"if(abs({scaled} - rint({scaled})) = 0.5D, signum({error}) / 2, 0D)"
    return f"if(abs({scaled}) < {double(2.0**53)}, rint({scaled} + {correction}) / 1e4D + 0D, {degrees})"
