"""Reports that match the customer ledger with itself and with the invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.schema import conform
from ledgerwise.operators.ranking import rank_values
from ledgerwise.operators.scan import ordered_scan
from ledgerwise.plans.measures import CURRENT_LINES_SQL, VERSION, current_lines
from ledgerwise.sources.tables import tables_of


def settle_customer_ledger(spark: SparkSession, source) -> DataFrame:
    """Pay each customer's charges from its credits, oldest first; one row per charge.

    Both sides are running totals: a charge covers the interval of money up to
    its own total, and the first credit whose total reaches that far settles
    it.  So all of a customer's totals are put into one order, highest first,
    and the earliest credit date so far is the one looked for.  Both scans
    split a customer's rows over tasks, however many it has.
    """
    amount = F.col("transaction_amount")
    entries = tables_of(spark, source).customer_transactions.where(amount != 0).select(
        "customer_id", "customer_transaction_id", "transaction_date", F.abs(amount).alias("amount"), (amount < 0).alias("is_credit"))
    credits = entries.where("is_credit").groupBy("customer_id", "transaction_date", "is_credit").agg(
        F.sum("amount").cast("decimal(38,2)").alias("amount"))
    both = entries.where("not is_credit").withColumn("amount", F.col("amount").cast("decimal(38,2)")).unionByName(
        credits, allowMissingColumns=True)
    totals = ordered_scan(both, [F.col("transaction_date"), F.col("customer_transaction_id")], ["customer_id", "is_credit"],
                          running_sums={"total": F.col("amount")})
    order = [F.col("total").desc(), F.col("is_credit").desc(), F.col("transaction_date"), F.col("customer_transaction_id")]
    matched = ordered_scan(totals, order, ["customer_id"],
                           running_max={"_paid_by": F.when(F.col("is_credit"), -F.unix_date("transaction_date"))},
                           segment_sums={"_credits": F.when(F.col("is_credit"), F.col("amount"))}).where("not is_credit")
    left_for_it = F.coalesce("_credits", F.lit(0)) - F.col("total") + F.col("amount")
    paid = F.greatest(F.lit(0), F.least(F.col("amount"), left_for_it)).cast("decimal(38,2)")
    settled = F.greatest("transaction_date", F.date_from_unix_date(-F.col("_paid_by")))
    out = matched.withColumn("paid_amount", paid).withColumns({
        "charge_amount": F.col("amount"), "open_amount": F.col("amount") - F.col("paid_amount"),
        "settled_date": F.when(F.col("amount") == F.col("paid_amount"), settled)})
    return conform(out, "customer_transaction_id bigint, customer_id bigint, transaction_date date, charge_amount decimal(18,2), "
                        "paid_amount decimal(38,2), open_amount decimal(38,2), settled_date date")


def reconcile_invoices_with_ledger(spark: SparkSession, source) -> DataFrame:
    """Invoices whose billed lines and ledger bookings differ, or that only one side knows.

    Both sides are summed per invoice before they meet in a full outer join.
    Credit notes take no part on either side.
    """
    t = tables_of(spark, source)
    billed = current_lines(t.invoice_lines, ["invoice_id", "extended_price", VERSION]).groupBy("invoice_id").agg(
        F.sum("extended_price").alias("billed_amount"))
    billed = billed.join(t.invoices.where("is_credit_note").select("invoice_id"), "invoice_id", "left_anti")
    booked = t.customer_transactions.where("transaction_type = 'Invoice' and invoice_id is not null").groupBy("invoice_id").agg(
        F.sum("transaction_amount").alias("booked_amount"), F.count(F.lit(1)).alias("booking_count"))
    both = billed.join(booked, "invoice_id", "full").where(~F.col("billed_amount").eqNullSafe(F.col("booked_amount")))
    issue = F.when(F.col("booked_amount").isNull(), "not_booked").when(F.col("billed_amount").isNull(), "not_billed").otherwise("amount_differs")
    out = both.withColumns({
        "issue": issue, "booking_count": F.coalesce("booking_count", F.lit(0)),
        "difference": F.coalesce("booked_amount", F.lit(0)) - F.coalesce("billed_amount", F.lit(0))})
    return conform(out, "invoice_id bigint, issue string, billed_amount decimal(38,2), booked_amount decimal(38,2), "
                        "booking_count bigint, difference decimal(38,2)")


def customer_credit_exposure(spark: SparkSession, source, near_share: str = "0.9") -> DataFrame:
    """Customers on credit hold, or with ``near_share`` of their credit limit in use, ranked by the excess over it.

    ``near_share`` is a decimal as text, so that balances are compared exactly.
    """
    t = tables_of(spark, source)
    balances = t.customer_transactions.groupBy("customer_id").agg(F.sum("transaction_amount").alias("open_balance"))
    accounts = t.customer_accounts.select("customer_id", "customer_name", "is_on_credit_hold", "credit_limit")
    known = accounts.join(balances, "customer_id", "left").withColumn("open_balance", F.coalesce("open_balance", F.lit(0).cast("decimal(28,2)")))
    near = F.col("open_balance") >= F.lit(near_share).cast("decimal(6,4)") * F.col("credit_limit")
    listed = known.where(F.col("is_on_credit_hold") | F.coalesce(near, F.lit(False))).withColumn(
        "excess", (F.col("open_balance") - F.col("credit_limit")).cast("decimal(38,2)"))
    ranked = rank_values(listed, "excess", descending=True, nulls_last=True, rank="excess_rank").withColumn(
        "excess_rank", F.when(F.col("excess").isNotNull(), F.col("excess_rank")))
    return conform(ranked, "customer_id bigint, customer_name string, is_on_credit_hold boolean, open_balance decimal(38,2), "
                           "credit_limit decimal(18,2), excess decimal(38,2), excess_rank bigint")


# DuckDB SQL stating each report's result; the tests compare the reports with it.
SETTLE_CUSTOMER_LEDGER_SQL = """
WITH charges AS (
  SELECT *, sum(transaction_amount) OVER (PARTITION BY customer_id ORDER BY transaction_date, customer_transaction_id) AS total
  FROM customer_transactions WHERE transaction_amount > 0
),
credits AS (
  SELECT customer_id, transaction_date AS day, sum(-sum(transaction_amount)) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS total
  FROM customer_transactions WHERE transaction_amount < 0 GROUP BY customer_id, transaction_date
),
paid AS (
  SELECT c.customer_transaction_id, min(k.day) FILTER (k.total >= c.total) AS day,
         greatest(0, least(any_value(c.transaction_amount),
                           coalesce(max(k.total), 0) - any_value(c.total) + any_value(c.transaction_amount))) AS amount
  FROM charges c LEFT JOIN credits k ON k.customer_id = c.customer_id GROUP BY 1
)
SELECT c.customer_transaction_id, c.customer_id, c.transaction_date, c.transaction_amount AS charge_amount,
       CAST(p.amount AS DECIMAL(38,2)) AS paid_amount, CAST(c.transaction_amount - p.amount AS DECIMAL(38,2)) AS open_amount,
       CASE WHEN p.amount = c.transaction_amount THEN greatest(c.transaction_date, p.day) END AS settled_date
FROM charges c JOIN paid p USING (customer_transaction_id)"""

RECONCILE_INVOICES_WITH_LEDGER_SQL = "WITH " + CURRENT_LINES_SQL + """,
billed AS (
  SELECT invoice_id, sum(extended_price) AS amount FROM cur
  WHERE invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE is_credit_note) GROUP BY 1
),
booked AS (
  SELECT invoice_id, sum(transaction_amount) AS amount, count(*) AS n FROM customer_transactions
  WHERE transaction_type = 'Invoice' AND invoice_id IS NOT NULL GROUP BY 1
)
SELECT invoice_id,
       CASE WHEN k.amount IS NULL THEN 'not_booked' WHEN b.amount IS NULL THEN 'not_billed' ELSE 'amount_differs' END AS issue,
       CAST(b.amount AS DECIMAL(38,2)) AS billed_amount, CAST(k.amount AS DECIMAL(38,2)) AS booked_amount,
       coalesce(k.n, 0) AS booking_count,
       CAST(coalesce(k.amount, 0) - coalesce(b.amount, 0) AS DECIMAL(38,2)) AS difference
FROM billed b FULL JOIN booked k USING (invoice_id) WHERE b.amount IS DISTINCT FROM k.amount"""

CUSTOMER_CREDIT_EXPOSURE_SQL = """
WITH known AS (
  SELECT a.*, coalesce((SELECT sum(transaction_amount) FROM customer_transactions t WHERE t.customer_id = a.customer_id), 0) AS open_balance
  FROM customer_accounts a
),
listed AS (
  SELECT *, open_balance - credit_limit AS excess FROM known WHERE is_on_credit_hold OR open_balance * 10 >= credit_limit * 9
)
SELECT customer_id, customer_name, is_on_credit_hold, CAST(open_balance AS DECIMAL(38,2)) AS open_balance, credit_limit,
       CAST(excess AS DECIMAL(38,2)) AS excess,
       CASE WHEN excess IS NOT NULL THEN rank() OVER (ORDER BY excess DESC NULLS LAST) END AS excess_rank
FROM listed"""
