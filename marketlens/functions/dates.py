"""Calendar-date helpers for listing ages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def calendar_date_prefix(created_at: Column) -> Column:
    """The calendar date written before the first 'T' of a creation timestamp.

    The UTC offset is ignored on purpose: '2024-07-31T23:30:00-02:00' is 31 July.
    Null when the text is not a valid yyyy-mm-dd date (epoch digits, 30 February...).
    """
    return iso_day(F.substring_index(created_at, "T", 1))


def iso_day(text: Column) -> Column:
    """A yyyy-mm-dd text as a date; anything else (including empty text) gives null."""
    return F.when(text.rlike(_ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def listing_age_days(day: Column, created_at: Column) -> Column:
    """Whole days from the written creation date to the sighting day; may be negative."""
    return F.datediff(day, calendar_date_prefix(created_at)).cast("long")


def publication_date(day: Column, age_days: Column) -> Column:
    """Sighting day minus the listing age, as yyyy-MM-dd text."""
    return F.date_format(F.date_sub(day, age_days.cast("int")), "yyyy-MM-dd")
