"""UTC date and time expressions, independent of the session time zone and the system clock."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 86_400
END_OF_YEAR_9999 = 253_402_300_799

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_UTC_TIME = rf"\A{_DATE}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
_ARCHIVE_NAME = rf"\A({_DATE})-(1?\d|2[0-3])\.json\.gz\z"


def parse_utc_seconds(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDThh:mm:ssZ`` timestamp to epoch seconds; return null if invalid."""
    return F.when(text.rlike(_UTC_TIME), F.unix_seconds(text.try_cast("timestamp_ltz")))


def parse_utc_date(text: Column) -> Column:
    """Parse the date from a ``YYYY-MM-DDThh:mm:ssZ`` timestamp; return null if invalid."""
    return F.when(text.rlike(_UTC_TIME), F.substring(text, 1, 10).try_cast("date"))


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``period_seconds``."""
    return seconds - F.pmod(seconds, F.lit(period_seconds))


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))


def parse_archive_hour(file_name: Column) -> Column:
    """Parse ``YYYY-MM-DD-H.json.gz`` to the hour's start in epoch seconds; null for other names."""
    day = F.regexp_extract(file_name, _ARCHIVE_NAME, 1).try_cast("date")
    hour = F.regexp_extract(file_name, _ARCHIVE_NAME, 2).try_cast("bigint")
    return F.unix_date(day).cast("bigint") * DAY + hour * HOUR
