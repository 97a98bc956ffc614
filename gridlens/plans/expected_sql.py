"""Shared fragments for the expected-result SQL that states what each job returns.

The statements run on DuckDB over views named after the stored tables. They
are the tests' independent statement of each job's result, written the
obvious way rather than the scalable way.
"""

AS_OF_EPOCH = 1711843200  # 2024-03-31T00:00:00Z, the jobs' default clock time
AS_OF_US = AS_OF_EPOCH * 1_000_000

# Characters trimmed from status and severity text: space, tab, LF, CR, FF, VT.
WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def event_time(x: str) -> str:
    """Epoch seconds to a UTC timestamp rounded to the microsecond, null outside 0001-9999."""
    return (f"CASE WHEN NOT isnan({x}) AND round({x} * 1e6) BETWEEN -62135596800000000 "
            f"AND 253402300799999999 THEN make_timestamptz(CAST(round({x} * 1e6) AS BIGINT)) END")


def decimal_text(x: str, digits: int) -> str:
    """Round half away from zero on the shortest decimal text of a double."""
    return (f"CASE WHEN isnan({x}) OR isinf({x}) THEN NULL "
            f"ELSE CAST(CAST({x} AS VARCHAR) AS DECIMAL(18,{digits})) END")


def ts_us(us: int) -> str:
    return f"make_timestamptz({int(us)})"


DISTINCT_READINGS = "(SELECT DISTINCT * FROM readings)"
