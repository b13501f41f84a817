"""Synthetic order deliveries and master data for the shop batch and streaming tests."""

from datetime import date, datetime
from decimal import Decimal

PRODUCTS = [(1, "P", "Pan", "Kitchen", Decimal(2))]
STORES = [(1, "S", "Shop", "Aston", "North")]


def march_date(day: int) -> date:
    return date(2026, 3, day)


def make_delivery(
    delivery_id: int,
    order_id: str,
    day: int,
    quantity: int | None = 1,
    *,
    fetched: int = 0,
    store: str = "S"
):
    """Build an order feed row for the given day of March 2026 with a unit price of 2 euros.

    The fetch timestamp is noon on day ``fetched``, which defaults to the order day.
    """
    fetched_at = datetime(2026, 3, fetched or day, 12)
    return (
        delivery_id,
        fetched_at,
        order_id,
        march_date(day),
        store,
        "P",
        quantity,
        Decimal(2),
        "2026-03-01T00:00:00Z",
    )
