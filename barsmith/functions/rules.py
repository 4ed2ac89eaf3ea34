"""Trade eligibility rules for bars, based on sale conditions and correction codes.

The *live* rules include or exclude a trade entirely. The *consolidated* rules of the CTA and UTP
feeds determine separately whether a trade updates the high and low, the last price, and the volume.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

ConditionCodes = Sequence[int]

# Sale condition codes excluded by each rule.
INTRADAY_EXCLUDED = (
    10,
    15,
    16,
    17,
    18,
    19,
    21,
    22,
    23,
    24,
    29,
    30,
    33,
    38,
    40,
    46,
    52,
    53,
)
DAY_EXCLUDED = (12,)
PRICE_EXCLUDED = (2, 7, 15, 16, 20, 21, 29, 37, 52, 53)
VOLUME_EXCLUDED = (15, 16, 38)

# Sale condition codes that identify specific trade types.
EXTENDED_HOURS = (12, 13)
OFFICIAL_CLOSE = (15,)
OFFICIAL_OPEN = (16,)
ODD_LOT = (37,)
OUT_OF_SEQUENCE = (10, 22, 32, 33)

# This tape uses the CTA feed's rules; all others use the UTP feed's.
CTA_TAPE = 1

_CONDITIONS_PARAM = "conditions ARRAY<SMALLINT>"
_TRADE_PARAMS = f"price DOUBLE, size BIGINT, {_CONDITIONS_PARAM}, correction INT"

# SQL function signatures by rule name, in dependency order. Parameter names match trade columns.
# Despite its established name, `neverAgg` is true for trades that are eligible to update prices.
SIGNATURES = {
    "updateIntraday": _TRADE_PARAMS,
    "updateDay": _TRADE_PARAMS,
    "updateVolume": _CONDITIONS_PARAM,
    "neverAgg": _CONDITIONS_PARAM,
    "ctaUpdateHighLow": _CONDITIONS_PARAM,
    "utpUpdateHighLow": _CONDITIONS_PARAM,
    "updateHighLow": f"{_CONDITIONS_PARAM}, tape INT",
    "ctaUpdateLast": _CONDITIONS_PARAM,
    "utpUpdateLast": _CONDITIONS_PARAM,
    "updateLast": f"{_CONDITIONS_PARAM}, tape INT",
}


def has_condition(codes: Iterable[int]) -> Column:
    """Check whether a trade has any of `codes`. Null conditions are treated as empty."""
    return expr(_has_condition_sql(codes))


def is_uncorrected() -> Column:
    return col("correction").isNull() | (col("correction") == 0)


@dataclass(frozen=True)
class TradeConditionRules:
    """Excluded condition codes for each rule. `day` applies in addition to `intraday`."""

    intraday: ConditionCodes = INTRADAY_EXCLUDED
    day: ConditionCodes = DAY_EXCLUDED
    price: ConditionCodes = PRICE_EXCLUDED
    volume: ConditionCodes = VOLUME_EXCLUDED
    # Feed-specific exclusions, applied in addition to `price`.
    cta_high_low: ConditionCodes = ()
    cta_last: ConditionCodes = ()
    utp_high_low: ConditionCodes = ()
    utp_last: ConditionCodes = ()
    # SQL expression overrides, keyed by rule name.
    redefined: Mapping[str, str] = field(default_factory=dict)

    def also_excluding(self, **extra_codes: Iterable[int]) -> TradeConditionRules:
        """Return a copy with codes added to the named exclusion sets."""
        merged_codes = {
            name: (*getattr(self, name), *codes) for name, codes in extra_codes.items()
        }
        return replace(self, **merged_codes)

    def redefining(self, name: str, body: str) -> TradeConditionRules:
        """Return a copy with one rule overridden in SQL. Dependent rules use the override too."""
        if name not in SIGNATURES:
            raise ValueError(f"{name} is none of the rules {', '.join(SIGNATURES)}")
        return replace(self, redefined={**self.redefined, name: body})

    def definitions(self) -> dict[str, str]:
        """Return each rule's SQL expression, with its dependencies referenced as function calls."""
        return self._from_code_sets(inline=False) | dict(self.redefined)

    def judge(self, trades: DataFrame, **rule_by_column: str) -> DataFrame:
        """Add boolean columns indicating whether each trade passes the named rules."""
        if self.redefined:
            # A hash suffix avoids function name collisions with other rule sets in the session.
            suffix = f"_{zlib.crc32(repr(self.definitions()).encode()):x}"
            if not trades.sparkSession.catalog.functionExists(
                f"{list(SIGNATURES)[-1]}{suffix}"
            ):
                register_sql_functions(trades.sparkSession, self, suffix)
            predicates = {
                name: f"coalesce({_function_call_sql(name, suffix)}, false)"
                for name in SIGNATURES
            }
        else:
            predicates = self._from_code_sets(inline=True)
        return trades.withColumns(
            {column: expr(predicates[name]) for column, name in rule_by_column.items()}
        )

    def _from_code_sets(self, inline: bool) -> dict[str, str]:
        def reference_rule(name: str) -> str:
            return f"({rule_sql[name]})" if inline else _function_call_sql(name)

        def has_none_of(excluded_codes: ConditionCodes) -> str:
            return f"NOT {_has_condition_sql(excluded_codes)}"

        valid_trade_sql = (
            "(correction IS NULL OR correction = 0) AND price <> 0 AND size <> 0"
        )
        rule_sql = {
            "updateIntraday": f"{valid_trade_sql} AND {has_none_of(self.intraday)}",
            "updateVolume": has_none_of(self.volume),
            "neverAgg": has_none_of(self.price),
        }
        rule_sql["updateDay"] = (
            f"{reference_rule('updateIntraday')} AND {has_none_of(self.day)}"
        )
        for measure, cta_codes, utp_codes in (
            ("HighLow", self.cta_high_low, self.utp_high_low),
            ("Last", self.cta_last, self.utp_last),
        ):
            cta_rule = f"ctaUpdate{measure}"
            utp_rule = f"utpUpdate{measure}"
            rule_sql[cta_rule] = (
                f"{reference_rule('neverAgg')} AND {has_none_of(cta_codes)}"
            )
            rule_sql[utp_rule] = (
                f"{reference_rule('neverAgg')} AND {has_none_of(utp_codes)}"
            )
            rule_sql[f"update{measure}"] = (
                f"if(tape = {CTA_TAPE}, {reference_rule(cta_rule)}, {reference_rule(utp_rule)})"
            )
        return rule_sql


STANDARD_RULES = TradeConditionRules()


def register_sql_functions(
    spark: SparkSession, rules: TradeConditionRules = STANDARD_RULES, suffix: str = ""
) -> None:
    """Register the rules as temporary SQL functions, replacing any existing definitions.

    Spark inlines SQL functions during query analysis, so a call has no overhead compared with the
    equivalent expression, and redefining a function also affects its callers.
    """
    rule_name_pattern = re.compile(rf"\b({'|'.join(SIGNATURES)})\b", re.IGNORECASE)
    definitions = rules.definitions()
    for name, parameters in SIGNATURES.items():
        body = rule_name_pattern.sub(rf"\g<1>{suffix}", definitions[name])
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{suffix}({parameters}) "
            f"RETURNS BOOLEAN RETURN {body}"
        )


def _function_call_sql(name: str, suffix: str = "") -> str:
    arguments = (parameter.split()[0] for parameter in SIGNATURES[name].split(","))
    return f"{name}{suffix}({', '.join(arguments)})"


def _has_condition_sql(codes: Iterable[int]) -> str:
    literals = ", ".join(f"{code:d}S" for code in sorted(set(codes)))
    return (
        f"coalesce(arrays_overlap(conditions, array({literals})), false)"
        if literals
        else "false"
    )
