"""Stock-code expressions.

Feeds name a stock ``600012.SH``; statements use the bare six digits and
sometimes lose leading zeros.  The common join key is the six-digit code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def six_digits(ts_code: Column | str) -> Column:
    """The code before the exchange suffix: ``600012.SH`` -> ``600012``."""
    return F.substring_index(F.col(ts_code) if isinstance(ts_code, str) else ts_code, ".", 1)


def exchange_of(ts_code: Column | str) -> Column:
    """The exchange suffix after the dot: ``600012.SH`` -> ``SH``."""
    col = F.col(ts_code) if isinstance(ts_code, str) else ts_code
    return F.when(F.instr(col, ".") > 0, F.substring_index(col, ".", -1))


def pad_code(code: Column | str) -> Column:
    """Left-pad a bare code with zeros to six digits, dropping any suffix and blanks."""
    col = F.col(code) if isinstance(code, str) else code
    bare = F.substring_index(F.trim(col), ".", 1)
    return F.when(F.length(bare) >= 6, bare).otherwise(F.lpad(bare, 6, "0"))
