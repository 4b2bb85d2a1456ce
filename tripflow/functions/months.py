"""Column expressions for the publisher's release schedule and file naming convention."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.time import month_label

# A month's archives are published by this day of the following month.
PUBLICATION_DAY = 15

_ARCHIVE_NAME_PATTERN = r"(?s)\A([0-9]{4})([0-9]{2}).*\.zip\z"
_VALID_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-(0[1-9]|1[0-2])\z"


def published_month(run_date: Column | str) -> Column:
    """Return the latest month published as of `run_date`, formatted as YYYY-MM."""
    months_back = F.when(F.dayofmonth(run_date) >= PUBLICATION_DAY, 1).otherwise(2)
    return month_label(F.add_months(F.trunc(run_date, "month"), -months_back))


def month_file_key(month: Column | str, suffix: str = "") -> Column:
    """Convert YYYY-MM to the YYYYMM file name prefix and append `suffix`."""
    return F.concat(F.translate(month, "-", ""), F.lit(suffix))


def archive_month(file_name: Column | str) -> Column:
    """Extract YYYY-MM from a file name matching YYYYMM*.zip, or return null for any other name."""
    is_archive = F.regexp_like(file_name, F.lit(_ARCHIVE_NAME_PATTERN))
    return F.when(
        is_archive, F.regexp_replace(file_name, _ARCHIVE_NAME_PATTERN, "$1-$2")
    )


def month_date(month: Column | str) -> Column:
    """Parse a YYYY-MM string as the first day of that month, or return null if it is invalid."""
    is_valid = F.regexp_like(month, F.lit(_VALID_MONTH_PATTERN))
    return F.when(is_valid, F.concat(month, F.lit("-01")).try_cast("date"))


def month_number(day: Column | str) -> Column:
    """Return a sequential month index for a date, so that months can be subtracted."""
    return F.year(day) * 12 + F.month(day)
