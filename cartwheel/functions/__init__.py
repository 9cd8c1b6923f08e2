"""Column expressions shared by the operators; all are Spark built-ins."""

from cartwheel.functions.scalars import (
    is_churned,
    order_time,
    parse_amount,
    parse_money,
    proposal_text,
    round_to_half,
    weekday_name,
    weekday_number,
    whole_days,
)

__all__ = [
    "is_churned",
    "order_time",
    "parse_amount",
    "parse_money",
    "proposal_text",
    "round_to_half",
    "weekday_name",
    "weekday_number",
    "whole_days",
]
