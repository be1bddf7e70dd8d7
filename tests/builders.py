"""Builders for test rows. All names, numbers and texts are synthetic."""

from datetime import date, timedelta

from tests.support import utc

START = utc("2026-01-01")


def day_key(day: date) -> int:
    return int(f"{day:%Y%m%d}")


def calendar(
    start_date: date, end_date: date, holidays: tuple[date, ...] = ()
) -> list[dict]:
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    return [
        {
            "date_key": day_key(day),
            "date": day,
            "year": day.year,
            "month": day.month,
            "day": day.day,
            "calendar_week": day.isocalendar().week,
            "day_of_week": day.isoweekday(),
            "day_name": f"{day:%a}",
            "is_weekend": day.isoweekday() >= 6,
            "season": ["winter", "spring", "summer", "autumn"][day.month % 12 // 3],
            "is_us_public_holiday": day in holidays,
        }
        for day in days
    ]


def store(key: int, **overrides) -> dict:
    defaults = {
        "store_name": f"Store {key}",
        "city": "Town",
        "is_online": False,
        "tax_rate": 0.0,
    }
    return {"store_key": key} | defaults | overrides


def product(
    key: int, price: float | None = 1.0, cost: float | None = 0.25, **overrides
) -> dict:
    return {
        "product_key": key,
        "list_price_usd": price,
        "cost_of_goods_usd": cost,
    } | overrides


def line(
    day: date | None, quantity: int | None = 1, store_key: int | None = 1, **overrides
) -> dict:
    keys = {"date_key": day and day_key(day), "store_key": store_key, "product_key": 1}
    return (
        keys | {"txn_seq": 1, "quantity_sold": quantity, "landed_ts": START} | overrides
    )


def fault(
    event_id: str,
    machine: str | None,
    code: str | None,
    hours: float | None,
    **overrides,
) -> dict:
    """Build a fault event logged the given number of hours after ``START``."""
    event_ts = None if hours is None else START + timedelta(hours=hours)
    return {
        "event_id": event_id,
        "machine_id": machine,
        "fault_code": code,
        "event_ts": event_ts,
    } | overrides


def order(
    order_id: str, machine: str | None, status: str, hours: float = 0, **overrides
) -> dict:
    created_ts = START + timedelta(hours=hours)
    return {
        "order_id": order_id,
        "machine_id": machine,
        "status": status,
        "created_ts": created_ts,
    } | overrides


def request(
    request_id: str, text: str | None = None, hours: float = 0, **overrides
) -> dict:
    defaults = {
        "request_time": START + timedelta(hours=hours),
        "requester": "ann",
        "endpoint_name": "chat",
    }
    return {"request_id": request_id, "request_text": text} | defaults | overrides


def span(
    span_id: int, trace_id: int, parent: int | None, start: int = 0, **overrides
) -> dict:
    ids = {"span_id": span_id, "trace_id": trace_id, "parent_span_id": parent}
    return (
        ids | {"start_ms": start, "tool": f"tool{span_id}", "state": "OK"} | overrides
    )


def pdf(*lines: str) -> bytes:
    """Build an uncompressed PDF that renders one string per line."""
    escaped = [
        text.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
        for text in lines
    ]
    content_stream = (
        "BT /F1 10 Tf 14 TL 50 780 Td\n"
        + "".join(f"({text}) Tj T*\n" for text in escaped)
        + "ET"
    )
    page = f"2 0 obj\n<< /Length {len(content_stream)} >>\nstream\n{content_stream}\nendstream\nendobj\n"
    return f"%PDF-1.4\n1 0 obj\n<< /Type /Catalog >>\nendobj\n{page}%%EOF\n".encode(
        "latin-1"
    )


def report_file(name: str, content: bytes, days: float = 0) -> dict:
    return {
        "file_name": name,
        "content": content,
        "modification_time": START + timedelta(days=days),
    }
