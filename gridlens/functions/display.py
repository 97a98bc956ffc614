"""Display-side expressions: rounding, units, colour classes, labels, defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends before comparing status or severity text.
WHITESPACE = " \t\n\r\f\u000b"

# Colour classes of the sensor status indicator: status (upper case) -> colour.
STATUS_COLOURS = {"OK": "green", "NORMAL": "green", "WARNING": "orange",
                  "CRITICAL": "red", "ANOMALY": "red"}
STATUS_DEFAULT_COLOUR = "grey"

# Colour classes of the alert list: severity (upper case) -> colour.
SEVERITY_COLOURS = {"NORMAL": "green", "INFO": "green", "WARNING": "orange",
                    "CRITICAL": "red"}
SEVERITY_DEFAULT_COLOUR = "blue"

# Substation display labels, checked in this order against the upper-cased id.
SUBSTATION_LABELS = (("ALPHA", "Alpha"), ("BETA", "Beta"), ("GAMMA", "Gamma"))

# Values shown for a sensor that has never reported.
DEFAULT_STATE = {"status": "OK", "voltage": 220.0, "current": 5.0, "frequency": 50.0}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(text: Column | str) -> Column:
    """Trimmed of surrounding white space and upper-cased."""
    return F.upper(F.btrim(_col(text), F.lit(WHITESPACE)))


def round_decimal(x: Column | str, digits: int) -> Column:
    """Round half away from zero on the number's decimal value.

    The cast goes through the double's shortest decimal text, so 1.005 rounds
    to 1.01. NaN and infinities give null.
    """
    return _col(x).try_cast(f"decimal(18,{digits})")


def fixed_text(x: Column | str, digits: int) -> Column:
    """The rounded number as text with exactly ``digits`` decimals."""
    return round_decimal(x, digits).cast("string")


def with_unit(x: Column | str, digits: int, unit: str) -> Column:
    """e.g. ``230.1 V``; null when the measure is null or NaN."""
    return F.concat(fixed_text(x, digits), F.lit(" " + unit))


def voltage_band(voltage: Column | str, warn: float = 240.0, critical: float = 260.0) -> Column:
    """Fixed dashboard bands with inclusive lower bounds; null for null or NaN."""
    v = _col(voltage)
    return (F.when(v.isNull() | F.isnan(v), F.lit(None).cast("string"))
            .when(v >= critical, "critical")
            .when(v >= warn, "warning")
            .otherwise("normal"))


def colour_class(text: Column | str, colours: dict[str, str], default: str) -> Column:
    key = normalized(text)
    expr = None
    for value, colour in colours.items():
        expr = (F.when(key == value, colour) if expr is None
                else expr.when(key == value, colour))
    return expr.otherwise(default)


def status_class(status: Column | str, colours: dict[str, str] | None = None,
                 default: str = STATUS_DEFAULT_COLOUR) -> Column:
    """Colour of a sensor status, case-insensitive; unknown statuses are grey."""
    return colour_class(status, colours or STATUS_COLOURS, default)


def severity_class(severity: Column | str, colours: dict[str, str] | None = None,
                   default: str = SEVERITY_DEFAULT_COLOUR) -> Column:
    """Colour of an alert severity, case-insensitive; unknown severities are blue."""
    return colour_class(severity, colours or SEVERITY_COLOURS, default)


def substation_label(sensor_id: Column | str, labels=SUBSTATION_LABELS) -> Column:
    """Display label by the first keyword contained in the upper-cased id, else null."""
    up = F.upper(_col(sensor_id))
    expr = None
    for keyword, label in labels:
        expr = (F.when(up.contains(keyword), label) if expr is None
                else expr.when(up.contains(keyword), label))
    return expr.otherwise(F.lit(None).cast("string"))


def fill_measure(x: Column | str, default: float = 0.0) -> Column:
    """A missing measure becomes ``default``; NaN stays NaN."""
    return F.coalesce(_col(x), F.lit(default))


def fill_status(status: Column | str, default: str = "OK") -> Column:
    return F.coalesce(_col(status), F.lit(default))


def text_or_null(x: Column) -> Column:
    """A value as text, with the word null for a missing value."""
    return F.coalesce(x.cast("string"), F.lit("null"))
