"""Column expressions shared by the reports."""

from ledgerline.functions.columns import (
    activity_status,
    address_number,
    address_street,
    addressing_title,
    full_name,
    half_up_ratio,
    minus_days,
    month_end,
    whole_units,
)

__all__ = [
    "activity_status",
    "address_number",
    "address_street",
    "addressing_title",
    "full_name",
    "half_up_ratio",
    "minus_days",
    "month_end",
    "whole_units",
]
