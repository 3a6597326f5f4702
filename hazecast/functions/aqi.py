"""PM2.5 concentration to the US Air Quality Index, as a native column expression.

The index is piecewise linear over seven closed concentration bands. A value
that falls between two bands (12.05), below zero or above the top band gets no
index. The result is rounded half to even in double precision, so 3.0 µg/m³
gives 12, not 13.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions import as_column

# US EPA PM2.5 breakpoints: (concentration low, concentration high, index low, index high).
PM25_BREAKPOINTS = [
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 350.4, 301, 400),
    (350.5, 500.4, 401, 500),
]


def pm25_to_aqi(pm25: Column | str, breakpoints=PM25_BREAKPOINTS) -> Column:
    """AQI of a PM2.5 concentration as INT; null outside every band.

    For the band [c_lo, c_hi] holding the value, the index is
    (i_hi - i_lo) / (c_hi - c_lo) * (c - c_lo) + i_lo, evaluated in doubles in
    that order and rounded half to even.
    """
    c = as_column(pm25).cast("double")
    expr = None
    for c_lo, c_hi, i_lo, i_hi in breakpoints:
        lo = F.lit(float(c_lo))
        hi = F.lit(float(c_hi))
        slope = (F.lit(float(i_hi)) - F.lit(float(i_lo))) / (hi - lo)
        value = F.rint(slope * (c - lo) + F.lit(float(i_lo))).cast("int")
        cond = (c >= lo) & (c <= hi)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(None).cast("int"))
