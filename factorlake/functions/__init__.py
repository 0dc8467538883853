"""Column-expression helpers shared by sources and operators."""

from factorlake.functions.codes import exchange_of, pad_code, six_digits
from factorlake.functions.dates import iso_date, ymd_date
from factorlake.functions.frames import by_code, full_avg, full_stddev_pop, full_stddev_samp, running, trailing

__all__ = [
    "by_code", "exchange_of", "full_avg", "full_stddev_pop", "full_stddev_samp",
    "iso_date", "pad_code", "running", "six_digits", "trailing", "ymd_date",
]
