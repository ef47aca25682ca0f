"""Archive file names, `weather_{city_id}_{issue_date}.json`: the only source of both fields."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.dates import ISO_DATE_PATTERN

_NAME_PATTERN = rf"\Aweather_(-?\d+)_({ISO_DATE_PATTERN})\.json\z"


def _extract_name_part(path: Column | str, group: int) -> Column:
    return F.regexp_extract(F.substring_index(path, "/", -1), _NAME_PATTERN, group)


def is_json_file(path: str = "file_path") -> Column:
    """Return true for `.json` paths, so that temporary and other files can be skipped."""
    return F.col(path).endswith(".json")


def extract_city_id_text(path: Column | str = "file_path") -> Column:
    """Return the raw city id text, or an empty string if the file name does not match."""
    return _extract_name_part(path, 1)


def extract_city_id(path: Column | str = "file_path") -> Column:
    """Return the city id from a file name, or null if it is missing or overflows a bigint."""
    return extract_city_id_text(path).try_cast("bigint")


def extract_issue_date(path: Column | str = "file_path") -> Column:
    """Return the issue date from a file name, or null if it is missing or invalid."""
    return _extract_name_part(path, 2).try_cast("date")


def archive_path(city_id: Column | str, issue_date: date) -> Column:
    """Build the archive file path for a city and issue date."""
    return F.concat(
        F.lit("bronze/weather_"), city_id, F.lit(f"_{issue_date.isoformat()}.json")
    )
