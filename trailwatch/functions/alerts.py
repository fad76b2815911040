"""Alert wording: rule-based reasons, recommendations and the incident text block."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailwatch.functions.time import wall_clock_text

# Indicator phrases, in the order they are listed.
NIGHT_PHRASE = "after-hours login detected"
FOREIGN_PHRASE = "foreign location detected"
LARGE_PHRASE = "unusually large data transfer"
FAILED_PHRASE = "failed authentication attempt"
BASELINE_PHRASE = "behavior deviates from normal baseline"

# Recommendation templates per severity, as (text before, text after) the reasons.
HIGH_TEMPLATE = ("SUSPEND ACCOUNT IMMEDIATELY. ", ". Escalate to security team.")
MEDIUM_TEMPLATE = ("MONITOR CLOSELY. Verify with user directly. ", ". Review in 24 hours.")
LOW_TEMPLATE = ("LOG AND REVIEW. Flag for weekly audit. ", ". No immediate action.")

RULE = "-" * 50


def reasons(night: Column, foreign: Column, volume: Column, failed: Column,
            large_mb: float = 500.0) -> Column:
    """The phrases of the indicators that fired, joined by ', '; a baseline phrase when none."""
    joined = F.concat_ws(
        ", ",
        F.when(night == 1, F.lit(NIGHT_PHRASE)),
        F.when(foreign == 1, F.lit(FOREIGN_PHRASE)),
        F.when(volume > F.lit(large_mb), F.lit(LARGE_PHRASE)),
        F.when(failed == 1, F.lit(FAILED_PHRASE)),
    )
    return F.when(joined == "", F.lit(BASELINE_PHRASE)).otherwise(joined)


def recommendation(sev: Column, why: Column) -> Column:
    """The action text for a severity, with the reasons inserted verbatim."""
    def fill(template):
        return F.concat(F.lit(template[0]), why, F.lit(template[1]))
    return (F.when(sev == "High", fill(HIGH_TEMPLATE))
            .when(sev == "Medium", fill(MEDIUM_TEMPLATE))
            .otherwise(fill(LOW_TEMPLATE)))


def volume_text(x: Column) -> Column:
    """A double as its shortest round-tripping decimal with at least one fractional digit
    and no exponent: 10.0 gives '10.0', 1e7 gives '10000000.0', 1e-5 gives '0.00001'."""
    s = x.cast("string")
    neg = F.startswith(s, F.lit("-"))
    body = F.regexp_replace(s, "^-", "")
    mantissa = F.substring_index(body, "E", 1)
    exponent = F.when(F.instr(body, "E") > 0,
                      F.substring_index(body, "E", -1).try_cast("int")).otherwise(F.lit(0))
    digits = F.regexp_replace(mantissa, r"\.", "")
    point = F.instr(mantissa, ".") - F.lit(1) + exponent  # digits left of the point
    ndig = F.length(digits)
    plain = (
        F.when(point >= ndig, F.concat(digits, F.repeat(F.lit("0"), point - ndig), F.lit(".0")))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(F.left(digits, point), F.lit("."), F.substr(digits, point + 1)))
    )
    trimmed = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), r"\.$", ".0")
    signed = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), trimmed)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), s).otherwise(signed)


def incident_block(number: Column, sev: Column, ts: Column, user: Column, action: Column,
                   resource: Column, location: Column, ip: Column, volume: Column,
                   score: Column, advice: Column) -> Column:
    """The eleven-line text block of one ranked incident."""
    return F.concat_ws(
        "\n",
        F.format_string("[INCIDENT #%03d] [%s]", number, F.upper(sev)),
        F.concat(F.lit("Timestamp   : "), wall_clock_text(ts)),
        F.concat(F.lit("User        : "), user),
        F.concat(F.lit("Action      : "), action),
        F.concat(F.lit("Resource    : "), resource),
        F.concat(F.lit("Location    : "), location),
        F.concat(F.lit("IP Address  : "), ip),
        F.concat(F.lit("Data Volume : "), volume_text(volume), F.lit(" MB")),
        F.concat(F.lit("Risk Score  : "), F.format_string("%.4f", score)),
        F.concat(F.lit("Recommended : "), advice),
        F.lit(RULE),
    )
