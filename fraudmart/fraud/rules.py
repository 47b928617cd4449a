"""SQL conditions and thresholds for the fraud rules.

Results and cities are compared as exact strings, and comparisons with null never match.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from fraudmart.functions.times import interval_sql

SUCCEEDED = "oper_result = 'SUCCESS'"
REJECTED = "oper_result = 'REJECT'"

VALIDITY_TYPES = ("passport", "contract")
SEQUENCE_TYPES = ("city", "amount")
EVENT_TYPES = VALIDITY_TYPES + SEQUENCE_TYPES

# The label for each event type in the bank's official report.
OFFICIAL_LABELS = {
    "passport": "Операция по просроченному или заблокированному паспорту",
    "contract": "Операция при недействующем договоре",
    "city": "Операции в разных городах в течение 1 часа",
    "amount": "Попытка подбора суммы (цепочка за 20 минут)",
}


@dataclass(frozen=True)
class CustomRule:
    """A SQL condition on an enriched transaction, with its lookback into the card's history.

    ``reach`` is the maximum lookback: the condition must be true only if every earlier transaction
    it references exists and falls within that interval. Use zero if it references none. If
    ``reach`` is unset, every load rescores the full history.
    """

    condition: str
    reach: timedelta | None = None


@dataclass(frozen=True)
class Rules:
    """Configuration for fraud scoring and reporting.

    ``city_gap``: maximum time between two successes in different cities that triggers an event.
    ``rejects``: number of consecutive rejections with decreasing amounts before a smaller success.
    ``guess_span``: maximum time from the first of those rejections to the success.
    ``labels``: label to store for each event type instead of its code.
    ``custom``: additional event types, each mapped to a ``CustomRule`` or a SQL condition.
    """

    city_gap: timedelta = timedelta(hours=1)
    rejects: int = 3
    guess_span: timedelta = timedelta(minutes=20)
    labels: Mapping[str, str] = field(default_factory=dict)
    custom: Mapping[str, CustomRule | str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.rejects < 1 or min(self.city_gap, self.guess_span) < timedelta(0):
            raise ValueError(
                "rejects must be positive, and no time limit may be negative"
            )
        if conflicting_names := set(self.custom) & set(EVENT_TYPES):
            raise ValueError(f"custom rules can't be named {sorted(conflicting_names)}")

    @property
    def horizon(self) -> timedelta | None:
        """The maximum lookback across all rules, or None if any rule's lookback is unknown."""
        lookbacks = [rule.reach for rule in self._custom_rules.values()]
        return (
            None
            if None in lookbacks
            else max(self.city_gap, self.guess_span, *lookbacks)
        )

    @property
    def _custom_rules(self) -> dict[str, CustomRule]:
        return {
            name: CustomRule(rule) if isinstance(rule, str) else rule
            for name, rule in self.custom.items()
        }

    @property
    def conditions(self) -> dict[str, str]:
        """The SQL condition for each event type, using the columns ``scoring.score`` provides."""
        return {
            "passport": is_passport_invalid(),
            "contract": is_contract_expired(),
            "city": is_city_changed(self.city_gap),
            "amount": is_amount_guessed(self.rejects, self.guess_span),
            **{name: rule.condition for name, rule in self._custom_rules.items()},
        }


DEFAULT_RULES = Rules()


def is_passport_invalid(date_expr: str = "date(trans_date)") -> str:
    """Build the condition for an expired or blacklisted passport. It is valid on its expiry date."""
    return f"({date_expr} > passport_valid_to OR {date_expr} >= first_listed)"


def is_contract_expired(date_expr: str = "date(trans_date)") -> str:
    """Build the condition for an expired account contract. ``valid_to`` is inclusive."""
    return f"({date_expr} > valid_to)"


def city_change_interval(city_col: str = "terminal_city") -> str:
    """Build SQL for the time between consecutive successes in different cities, otherwise null.

    The result is also null if either city is unknown.
    """
    city_changed = f"{SUCCEEDED} AND {city_col} != last_success.{city_col}"
    return f"if({city_changed}, trans_date - last_success.trans_date, NULL)"


def is_city_changed(max_gap: timedelta, city_col: str = "terminal_city") -> str:
    """Build the condition for a card changing city within ``max_gap``."""
    return f"({city_change_interval(city_col)} <= {interval_sql(max_gap)})"


def amount_guess_duration(num_rejects: int) -> str:
    """Build SQL for the time from the first of ``num_rejects`` consecutive rejections to a success.

    The result is null unless the success directly follows the rejections and the amounts strictly
    decrease from the first rejection through the success.
    """
    conditions = [SUCCEEDED]
    for offset in range(1, num_rejects + 1):
        next_amount = f"attempt_{offset - 1}.amt" if offset > 1 else "amt"
        conditions += [
            f"attempt_{offset}.{REJECTED}",
            f"attempt_{offset}.amt > {next_amount}",
        ]
    return f"if({' AND '.join(conditions)}, trans_date - attempt_{num_rejects}.trans_date, NULL)"


def is_amount_guessed(num_rejects: int, max_duration: timedelta) -> str:
    """Build the condition for amount guessing with ``num_rejects`` rejections in ``max_duration``."""
    return f"({amount_guess_duration(num_rejects)} <= {interval_sql(max_duration)})"
