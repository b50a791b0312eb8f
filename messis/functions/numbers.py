"""Number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_locale_number(text) -> Column:
    """Parse decimal-comma text with an optional thousands dot.

    Every '.' is a thousands separator and ',' is the decimal point, so
    ``'1.234,5'`` is 1234.5, ``'2.924'`` is 2924 and ``'-0,07'`` is -0.07.
    Empty or unparseable text gives null.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    normalised = F.translate(t, ",.", ".")
    return F.when(F.length(t) > 0, normalised.try_cast("double"))
