"""Test reports and audits on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from starwright.plans.audits.times import audit_arrival_delay, audit_placeholder_dates
from starwright.plans.audits.units import audit_mixed_units
from starwright.plans.facts.stock import derive_stock_movements
from starwright.plans.history.statuses import invoice_status_spans
from starwright.plans.reports.open_items import receivables_aging, unsold_stock
from tests.compare import assert_rows_equal
from tests.warehouses import day, write_warehouse


def test_receivables_aging_marks_only_outstanding_debt_as_open(spark, tmp_path):
    # Unless overridden, each invoice has its own account, totals 100 and is ten days overdue.
    overrides = {
        2: {"status": " Paid"},
        7: {"total": None},
        8: {"issued_at": None},
        9: {"status": "void"},
    }
    defaults = {
        "revision": 1,
        "issued_at": day(1),
        "due_date": date(2024, 12, 21),
        "total": Decimal(100),
    }
    invoices = [
        {"invoice_id": n, "account_id": n, **defaults, **overrides.get(n, {})}
        for n in range(1, 12)
    ]
    records = [
        ("P-30", "3", "never", "100"),
        ("40", "4", "2024-06-01", "130"),
        ("50", "5", "2024-06-01", "30"),
        ("51", "5", "2024-07-01", "45"),
        ("52", "5", "2025-01-01", "25"),
        ("60", "6", "2024-06-01", "10"),
        ("060", "6", "2024-06-01", "20"),
        ("90", "9", "2024-06-01", "100"),
        ("100", "10", "2024-06-01", "1,5"),
        ("n/a", "11", "2024-06-01", "40"),
        ("n/a", "11", "2024-06-01", "40"),
        ("120", "INV?", "2024-06-01", "7"),
    ]
    fields = ("row_id", "payment_no", "invoice_no", "paid_on", "amount")
    payments = [
        dict(zip(fields, (i, *record), strict=True)) for i, record in enumerate(records)
    ]
    source = write_warehouse(
        tmp_path / "source", invoices=invoices, payment_extract=payments
    )
    expected = [
        (1, "open", "1_to_30", 1, 100),
        (2, "marked_paid", "1_to_30", 1, 100),
        (4, "credit", "1_to_30", 1, -30),
        (5, "open", "1_to_30", 1, 25),
        (6, "open", "1_to_30", 1, 80),
        (7, "unknown_amount", "1_to_30", 1, 0),
        (8, "open", "1_to_30", 1, 100),
        (9, "unapplied_payment", None, 1, -100),
        (10, "open", "1_to_30", 1, 100),
        (10, "unapplied_payment", None, 1, 0),
        (11, "open", "1_to_30", 1, 20),
        (None, "unapplied_payment", None, 1, -7),
    ]
    assert_rows_equal(receivables_aging(spark, source), expected)


def test_rows_with_null_event_time_are_missed_by_every_lookback(spark, tmp_path):
    sale_times = [day(20), day(19), day(10), None]
    lines = [
        {"line_id": i, "sold_at": ts, "loaded_at": day(20)}
        for i, ts in enumerate(sale_times)
    ]
    delays_df = audit_arrival_delay(
        spark, write_warehouse(tmp_path / "source", invoice_lines=lines * 2)
    )
    expected = [
        (days, 4, missed, 1, 10)
        for days, missed in {0: 3, 1: 2, 2: 2, 7: 2, 30: 1}.items()
    ]
    assert_rows_equal(
        delays_df.where("table_name = 'invoice_lines'").drop("table_name"), expected
    )


def test_outlier_dates_are_flagged_as_placeholders(spark, tmp_path):
    dates = (
        [date(2024, 1, n) for n in range(1, 20)]
        + [date(2019, 5, 5), date(9999, 12, 31)]
        + [date(1900, 1, 1)] * 30
    )
    invoices = [
        {"invoice_id": i, "due_date": due_date}
        for i, due_date in enumerate([*dates, None])
    ]
    flagged_df = audit_placeholder_dates(
        spark, write_warehouse(tmp_path / "source", invoices=invoices)
    )
    expected = [
        ("invoices.due_date", date(1900, 1, 1), 30),
        ("invoices.due_date", date(9999, 12, 31), 1),
    ]
    assert_rows_equal(
        flagged_df.select("column_name", "stored_date", "row_count"), expected
    )


def test_unsold_stock_requires_full_month_on_hand_without_sales(spark, tmp_path):
    february = datetime(2024, 2, 20)
    levels = [
        (1, day(5), 4),
        (2, day(5), 6),
        (3, day(5), 9),
        (4, day(5), 2),
        (4, february, 0),
        (5, february, 8),
    ]
    counts = [
        {
            "count_id": i,
            "depot_code": "D",
            "product_id": product_id,
            "counted_at": ts,
            "on_hand": units,
        }
        for i, (product_id, ts, units) in enumerate(levels)
    ]
    # A sale, a return, and a sale in another depot.
    sales = [(1, "D", 1), (2, "D", -1), (3, "E", 1)]
    lines = [
        {"product_id": n, "depot_code": code, "quantity": units, "sold_at": february}
        for n, code, units in sales
    ]
    report_df = unsold_stock(
        spark,
        write_warehouse(tmp_path / "source", stock_counts=counts, invoice_lines=lines),
    )
    assert_rows_equal(report_df, [("D", date(2024, 2, 1), None, 3, 2, 15)])


def test_reverting_to_earlier_status_starts_new_span(spark, tmp_path):
    history = [
        (1, 1, "open"),
        (2, 2, "open"),
        (4, 3, "paid"),
        (3, 4, "void"),
        (5, 6, None),
        (6, 6, "open"),
    ]
    invoices = [
        {"invoice_id": 1, "revision": rev, "loaded_at": day(n), "status": status}
        for rev, n, status in history
    ]
    spans_df = invoice_status_spans(
        spark, write_warehouse(tmp_path / "source", invoices=invoices * 2)
    )
    expected = [
        (1, "open", 1, day(1), day(3), 2 * 86_400),
        (2, "paid", 4, day(3), day(6), 3 * 86_400),
        (3, "open", 6, day(6), None, None),
    ]
    assert_rows_equal(spans_df.drop("invoice_id"), expected)


def test_sale_is_assigned_to_first_stock_count_at_or_after_it(spark, tmp_path):
    stock_key = {"depot_code": "D", "product_id": 1}
    levels = [(day(2), 10), (day(4), 99), (day(4), 7), (day(5), None), (day(6), 20)]
    counts = [
        {"count_id": i, "counted_at": ts, "on_hand": units, **stock_key}
        for i, (ts, units) in enumerate(levels)
    ]
    sales = [
        (day(2), 50),
        (day(3), 2),
        (day(4), 1),
        (day(4) + timedelta(microseconds=1), -4),
        (day(7), 60),
    ]
    lines = [
        {"line_id": i, "sold_at": ts, "quantity": units, **stock_key}
        for i, (ts, units) in enumerate(sales)
    ]
    source = write_warehouse(
        tmp_path / "source", stock_counts=counts, invoice_lines=lines * 2
    )
    movements_df = derive_stock_movements(spark, source).select(
        "count_id", "net_change", "sold_units", "unexplained_units"
    )
    assert_rows_equal(movements_df, [(0, 10, 0, 10), (2, -3, 3, 0), (4, 13, -4, 9)])


def test_prices_differing_tenfold_from_lower_median_are_flagged(spark, tmp_path):
    prices = [
        (1, price) for price in ("0.20", "0.21", "2", "3", "19.99", "20", "0")
    ] + [(2, "1"), (2, "500")]
    lines = [
        {"line_id": i, "product_id": key, "unit_price": Decimal(price)}
        for i, (key, price) in enumerate(prices)
    ]
    flagged_df = audit_mixed_units(
        spark, write_warehouse(tmp_path / "source", invoice_lines=lines + lines[:1] * 5)
    )
    assert_rows_equal(
        flagged_df.select("line_id", "usual_price", "flaw"),
        [(0, 2, "too_low"), (5, 2, "too_high")],
    )
