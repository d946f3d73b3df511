"""Naive pure-Python reference implementations used to verify the Spark code."""

import math
import re
import unicodedata
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def trim(text):
    return text and text.strip(
        "".join(c for c in text if unicodedata.category(c) == "Zs")
    )


def normalize_code(text):
    return text and trim(text).upper()


def read_date(text):
    for pattern, step in (
        (r"(\d{4})-(\d\d?)-(\d\d?)", 1),
        (r"(\d\d?)/(\d\d?)/(\d{4})", -1),
    ):
        if match := re.fullmatch(pattern, trim(text or ""), re.ASCII):
            try:
                return date(*map(int, match.groups()[::step]))
            except ValueError:
                return None
    return None


def parse_number(text):
    stripped = (text or "").strip(" \t\n\r\v\f")
    return Decimal(stripped) if _NUMBER.fullmatch(stripped) else None


def read_int(text):
    number = parse_number(text)
    if number is None or number.copy_abs() > 2**32:
        return None
    rounded = int(number.to_integral_value(ROUND_HALF_UP))
    return rounded if -(2**31) <= rounded < 2**31 else None


def read_double(text):
    number = parse_number(text)
    return float(number) if number is not None and math.isfinite(number) else None


def validate_records(records):
    """Return each record's parsed values, occurrence number and rejection reason, in order."""
    id_counts, validated = Counter(), []
    for order_id, order_date, store, sku, quantity, price in records:
        order_id = trim(order_id) or None
        order_date = read_date(order_date)
        store = normalize_code(store)
        sku = normalize_code(sku)
        quantity = read_int(quantity)
        price = read_double(price)
        id_counts[order_id] += 1
        checks = {
            "missing_order_id": order_id,
            "unparseable_or_missing_date": order_date,
            "non_numeric_quantity": quantity is not None,
            "non_positive_quantity": (quantity or 0) > 0,
            "invalid_price": (price or 0) > 0,
            "missing_store": store,
            "missing_sku": sku,
            "duplicate_order_id": id_counts[order_id] == 1,
        }
        reason = next((name for name, passed in checks.items() if not passed), None)
        occurrence = id_counts[order_id] if order_id else None
        validated.append(
            (order_id, order_date, store, sku, quantity, price, occurrence, reason)
        )
    return validated


def auc(scores_and_labels):
    """Compute ROC AUC as the share of correctly ranked positive-negative pairs; ties count half."""
    pair_scores = [
        (positive_score > negative_score) + (positive_score == negative_score) / 2
        for positive_score, label in scores_and_labels
        for negative_score, other_label in scores_and_labels
        if label and not other_label
    ]
    return sum(pair_scores) / len(pair_scores) if pair_scores else None
