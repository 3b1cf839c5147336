"""Checks after the screening: offers to withdraw, loan totals that fall, bureau rows that are out of date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlend.operators.loans import dls_customers, otr_customers, require_snapshots, writeoff_customers


def offer_withdrawals(
    offers: DataFrame,
    snapshots: DataFrame,
    writeoffs: DataFrame,
    otr: DataFrame,
    dls: DataFrame,
    as_of: date,
    max_overdue_days: int = 30,
) -> DataFrame:
    """Customers of the latest offer run who are overdue on ``as_of`` or on an exclusion list, with the reasons.

    The latest run is the one with the greatest ``start_date``.  Offers without a
    urn match no loan and are left out.  Raises ``MissingSnapshotError`` when the
    loan book has no rows on ``as_of``, as every customer would look clean.
    """
    require_snapshots(snapshots, [as_of], 1)
    latest = offers.join(offers.agg(F.max("start_date").alias("start_date")), "start_date")
    amount = F.when(~F.isnan("max_amount_approved"), F.col("max_amount_approved"))
    customers = (
        latest.where(F.col("urn").isNotNull())
        .groupBy("urn")
        .agg(F.sort_array(F.collect_set("offer_id")).alias("offer_ids"), F.max(amount).alias("max_amount"))
    )
    loans = (
        snapshots.where((F.col("snapshot_date") == F.lit(as_of)) & F.col("urn").isNotNull())
        .groupBy("urn")
        .agg(F.max("overdue_days").alias("_dpd"), F.max("max_overdue_days").alias("_worst"))
    )
    joined = customers.join(loans, "urn", "left")
    for name, listed in (("writeoff", writeoff_customers(writeoffs)), ("otr", otr_customers(otr)), ("dls", dls_customers(dls))):
        joined = joined.join(listed.withColumn(f"_{name}", F.lit(True)), "urn", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_dpd") != 0, F.lit("dpd")),
            F.when(F.col("_worst") > max_overdue_days, F.lit("overdue")),
            *[F.when(F.col(f"_{name}"), F.lit(name)) for name in ("writeoff", "otr", "dls")],
        )
    )
    return joined.select("urn", "offer_ids", "max_amount", reasons.alias("reasons")).where(F.size("reasons") > 0)


def snapshot_regressions(snapshots: DataFrame, max_overdue_days: int = 30) -> DataFrame:
    """Snapshot rows whose instalments paid or worst overdue spell lie below an earlier snapshot of the account.

    Both are running totals, so a fall is a fault of the feed.  Rows repeated
    within a snapshot count once; where they differ, the one with the greatest
    totals counts.  Rows without an account number or date are left out.
    """
    row = F.struct("max_overdue_days", "emi_paid", "urn")
    rows = (
        snapshots.where(F.col("account_no").isNotNull() & F.col("snapshot_date").isNotNull())
        .repartition("account_no")
        .groupBy("account_no", "snapshot_date")
        .agg(F.max(row).alias("_row"))
        .select("account_no", "snapshot_date", "_row.*")
    )
    earlier = Window.partitionBy("account_no").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    compared = rows.withColumns({f"earlier_{c}": F.max(c).over(earlier) for c in ("emi_paid", "max_overdue_days")})

    def fell(c: str) -> Column:
        return F.coalesce(F.col(c) < F.col(f"earlier_{c}"), F.lit(False))

    hides = (F.col("max_overdue_days") <= max_overdue_days) & (F.col("earlier_max_overdue_days") > max_overdue_days)
    return compared.where(fell("emi_paid") | fell("max_overdue_days")).select(
        "snapshot_date",
        "account_no",
        "urn",
        "emi_paid",
        "earlier_emi_paid",
        "max_overdue_days",
        "earlier_max_overdue_days",
        F.coalesce(hides, F.lit(False)).alias("hides_overdue"),
    )


def stale_tradelines(extract: DataFrame, screening_date: date, max_age: int = 15) -> tuple[DataFrame, DataFrame]:
    """Bureau rows reported more than ``max_age`` days before the screening, and the rows whose date is unreadable.

    ``report_date`` holds day-month-year text; blanks around it are ignored.
    """
    text = F.trim(F.col("report_date"), F.lit(" \t\r\n"))
    iso = F.regexp_replace(text, "^([0-9]{2})-([0-9]{2})-([0-9]{4})$", "$3-$2-$1")
    reported = F.when(text.rlike("^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), iso.try_cast("date"))
    aged = extract.withColumn("age_days", F.datediff(F.lit(screening_date), reported))
    return aged.where(F.col("age_days") > max_age), aged.where(F.col("age_days").isNull()).drop("age_days")


def offer_outcomes(offers: DataFrame, accounts: DataFrame, snapshots: DataFrame, days: int = 60, late_days: int = 30) -> DataFrame:
    """Every published offer with the loans its customer took within ``days``, and how many fell behind.

    A loan goes to the latest offer of its customer and product made on or up to ``days`` before its disbursal; of
    several made that day, to the one with the greatest id.  An offer counts from its first time stamp, so a batch
    that is appended again changes nothing.
    """
    made = offers.groupBy("offer_id").agg(F.to_date(F.substring(F.min("time_stamp"), 1, 10)).alias("offered_on"))
    # Offers and loans meet in spans of that many days, so a customer's long history is not compared with itself.
    span = lambda day: F.floor(F.unix_date(day) / (days + 1))
    terms = offers.select("offer_id", "urn", "product").distinct().join(made, "offer_id")
    terms = terms.groupBy("urn", "product", "offered_on").agg(F.max("offer_id").alias("offer_id"))
    terms = terms.withColumn("span", F.explode(F.array(span("offered_on"), span("offered_on") + 1)))
    loans = accounts.select("account_no", "urn", "product", "sanctioned_amount", "disbursed_date", span("disbursed_date").alias("span"))
    waited = F.datediff("disbursed_date", "offered_on")
    credited = (
        loans.join(terms, ["urn", "product", "span"])
        .where(waited.between(0, days))
        .groupBy("account_no", "sanctioned_amount")
        .agg(F.max(F.struct("offered_on", "offer_id")).alias("offer"))
        .select("account_no", "sanctioned_amount", "offer.offer_id")
    )
    late = snapshots.where(F.col("overdue_days") > late_days).select("account_no").distinct().withColumn("late", F.lit(True))
    amount = F.when(~F.isnan("sanctioned_amount"), F.col("sanctioned_amount"))
    results = credited.join(late, "account_no", "left").groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum(amount).alias("lent"), F.count("late").alias("late_loans")
    )
    none = F.lit(0).cast("bigint")
    return made.join(results, "offer_id", "left").select(
        "offer_id",
        "offered_on",
        F.coalesce("loans", none).alias("loans"),
        F.coalesce("lent", F.lit(0.0)).alias("lent"),
        F.coalesce("late_loans", none).alias("late_loans"),
    )


def nearest_match(rows: DataFrame, group: Sequence[str], tolerance: float = 0.1) -> DataFrame:
    """For each row that is not ``ok``, the ``ok`` row of its group with the nearest amount and another urn.

    ``rows`` has ``group``, user_key, urn, amount (a decimal), ok and late; equal urns must have equal amounts.
    Amounts may differ by ``tolerance`` of the searching row's; ties go to the smallest user_key.  Returns
    ``group``, user_key, late and match, a struct of user_key, urn and late, NULL where there is none.

    Rows are compared within steps of the amounts' logarithm, so a group that holds very many is split up.
    """
    amount = F.col("amount").cast("double")
    step = F.when(amount > 0, F.floor(F.ln(amount) / F.lit(-log(1 - tolerance) * 1.001))).otherwise(F.lit(-(1 << 40)))
    keyed = rows.withColumn("step", step)
    # Of all rows with one amount, only the first of two customers can be chosen.
    per_urn = keyed.where("ok").groupBy(*group, "step", "amount", "urn").agg(F.min(F.struct("user_key", "urn", "late")).alias("row"))
    first_two = Window.partitionBy(*group, "step", "amount").orderBy("row.user_key")
    ranked = per_urn.withColumn("rank", F.row_number().over(first_two)).where("rank <= 2")
    offered = ranked.groupBy(*group, "step", "amount").agg(F.sort_array(F.collect_list("row")).alias("found"))
    offered = offered.withColumn("step", F.explode(F.array(F.col("step") - 1, "step", F.col("step") + 1)))
    searching = keyed.where("NOT ok").select(*group, "step", "amount", "user_key", "urn", "late")
    both = offered.unionByName(searching, allowMissingColumns=True)
    here = F.struct("amount", F.get("found", F.lit(0)).alias("row"))
    offer = F.when(F.col("found").isNotNull(), here)

    def beside(order: Column) -> Column:
        """The nearest offer with a smaller (or greater) amount: searching rows come before offers of their amount."""
        before = Window.partitionBy(*group, "step").orderBy(order, F.col("found").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(offer, ignorenulls=True).over(before)

    equal = F.max("found").over(Window.partitionBy(*group, "step", "amount"))
    seen = both.withColumns({"below": beside(F.asc("amount")), "above": beside(F.desc("amount")), "equal": equal}).where("found IS NULL")
    other = F.get(F.filter("equal", lambda row: row["urn"] != F.col("urn")), F.lit(0))
    apart = lambda side: F.abs(F.col(f"{side}.amount") - F.col("amount"))
    reach = lambda side: F.when(
        apart(side).cast("double") <= F.col("amount").cast("double") * tolerance, F.struct(apart(side).alias("apart"), f"{side}.row")
    )
    return seen.select(*group, "user_key", "late", F.coalesce(other, F.least(reach("below"), reach("above"))["row"]).alias("match"))
