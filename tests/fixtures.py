"""Hand-sized sales tables for edge cases.

All names, ids and amounts here are invented for the tests.
"""

from datetime import date, datetime, timezone
from decimal import Decimal

from ledgerwise.sources.tables import SCHEMAS, SalesTables

D = Decimal
TS0 = datetime(2016, 1, 1, tzinfo=timezone.utc)


def frame(spark, name, rows):
    """A DataFrame of ``name`` from dicts; missing columns are NULL."""
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def tables(spark, **rows):
    return SalesTables(spark, frames={name: frame(spark, name, r) for name, r in rows.items()})


def line(line_id, invoice_id, item, qty, price, profit=D("0"), ts=TS0, description="x"):
    return dict(invoice_line_id=line_id, invoice_id=invoice_id, stock_item_id=item, quantity=qty,
                extended_price=D(price), line_profit=D(profit), last_edited_when=ts, description=description)


def invoice(invoice_id, customer_id, day, dry=0, chiller=0):
    return dict(invoice_id=invoice_id, customer_id=customer_id, invoice_date=day, total_dry_items=dry,
                total_chiller_items=chiller, is_credit_note=False, last_edited_when=TS0)


def account(customer_id, name):
    return dict(customer_id=customer_id, customer_name=name, bill_to_customer_id=customer_id,
                delivery_city_id=1, account_opened_date=date(2012, 1, 1), is_on_credit_hold=False,
                phone_number="000")


def entry(entry_id, customer_id, day, amount, kind="Invoice", invoice_id=None):
    return dict(customer_transaction_id=entry_id, customer_id=customer_id, transaction_date=day, transaction_amount=D(amount),
                transaction_type=kind, invoice_id=invoice_id, is_finalized=True, last_edited_when=TS0)
