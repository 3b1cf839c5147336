"""Credit-bureau screening: ingest the extract, total it per applicant, screen candidates.

The extract arrives as text, one row per tradeline, many per applicant and
skewed.  Amounts are summed first and truncated to whole units afterwards, so
a summed overdue of 0.99 passes while two rows of 0.60 fail.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlend.functions.columns import amount_readable, parse_amount, truncate_whole
from agentlend.policy import BureauPolicy
from agentlend.sources.files import select_by_name

# Extract header (as delivered) to pipeline name, in output order.
BUREAU_FIELDS = {
    "reference_no": "applicant_id",
    "wof_amt_before_2years": "writeoff_before_2y",
    "wof_amt_inlast_2years": "writeoff_last_2y",
    "overdue_amt_non_clsdloans": "overdue_amt",
    "monthly_emi_amt_non_clsdloans": "instalment_amt",
    "oustanding_amt_non_clsdloans": "outstanding_amt",
}
AMOUNT_FIELDS = tuple(v for v in BUREAU_FIELDS.values() if v != "applicant_id")
TRUNCATED_FIELDS = ("writeoff_before_2y", "writeoff_last_2y", "overdue_amt")
CANDIDATE_COLUMNS = ("urn", "mobile_number", "branch_code", "risk_grade", "sanctioned_amount", "maturity_date")
SUMMARY_COLUMNS = ("applicant_id", *AMOUNT_FIELDS, "total_writeoff")


def bureau_fields(extract: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """The six fields of the extract, chosen by header name and renamed, still as text."""
    return select_by_name(extract, fields or BUREAU_FIELDS)


def _readable() -> F.Column:
    return reduce(lambda a, b: a & b, [amount_readable(c) for c in AMOUNT_FIELDS])


def bureau_ingest(extract: DataFrame, fields: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse the extract; return (rows with readable amounts, quarantined raw rows).

    The applicant reference stays text exactly as sent (leading zeros kept);
    only an empty reference becomes NULL.  A row with any amount that is
    neither missing nor a plain decimal goes, as delivered, to the quarantine.
    """
    raw = bureau_fields(extract, fields)
    ok = _readable()
    clean = raw.where(ok).select(
        F.when(F.col("applicant_id") != F.lit(""), F.col("applicant_id")).alias("applicant_id"),
        *[parse_amount(c).alias(c) for c in AMOUNT_FIELDS],
    )
    quarantine = raw.where(~ok)
    return clean, quarantine


def bureau_summary(clean: DataFrame) -> DataFrame:
    """Per applicant, the five amounts summed (NULLs ignored, 0 when all NULL) and the combined write-off.

    Partial aggregation before the exchange absorbs applicants with very many
    tradelines.
    """
    sums = (
        clean.where(F.col("applicant_id").isNotNull())
        .groupBy("applicant_id")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in AMOUNT_FIELDS])
    )
    return sums.withColumn("total_writeoff", F.col("writeoff_before_2y") + F.col("writeoff_last_2y"))


def bureau_join(candidates: DataFrame, summary: DataFrame) -> DataFrame:
    """Inner join on mobile number = applicant id, exact text: no bureau record, no offer."""
    return candidates.join(summary, F.col("mobile_number") == F.col("applicant_id"), "inner")


def truncate_amounts(df: DataFrame, cols=TRUNCATED_FIELDS) -> DataFrame:
    """Truncate the overdue and both write-off totals toward zero to whole units."""
    return df.withColumns({c: truncate_whole(c) for c in cols})


def bureau_rule_columns(policy: BureauPolicy = BureauPolicy()) -> dict[str, F.Column]:
    """Failure flags of the three bureau rules over truncated amounts."""
    return {
        "fails_overdue": F.col("overdue_amt") != F.lit(policy.max_overdue),
        "fails_recent_writeoff": F.col("writeoff_last_2y") != F.lit(policy.max_recent_writeoff),
        "fails_old_writeoff": F.col("writeoff_before_2y") > F.lit(policy.max_old_writeoff),
    }


def bureau_filter(df: DataFrame, policy: BureauPolicy = BureauPolicy()) -> DataFrame:
    """Keep rows with no overdue, no recent write-off and old write-offs within the limit."""
    fails = list(bureau_rule_columns(policy).values())
    return df.where(~(fails[0] | fails[1] | fails[2]))


def bureau_screen(candidates: DataFrame, summary: DataFrame) -> DataFrame:
    """Joined and truncated candidate rows, before the bureau rules."""
    return truncate_amounts(bureau_join(candidates, summary))


def bureau_rejections(screen: DataFrame, policy: BureauPolicy = BureauPolicy()) -> DataFrame:
    """Which bureau rules each joined candidate row fails."""
    rules = bureau_rule_columns(policy)
    passes = ~(rules["fails_overdue"] | rules["fails_recent_writeoff"] | rules["fails_old_writeoff"])
    return screen.select(
        "urn",
        "mobile_number",
        "overdue_amt",
        "writeoff_last_2y",
        "writeoff_before_2y",
        *[v.alias(k) for k, v in rules.items()],
        passes.alias("passes"),
    )


def bureau_unmatched(candidates: DataFrame, summary: DataFrame) -> DataFrame:
    """Candidate rows with no bureau record (or no mobile number), repeats kept."""
    return candidates.join(
        summary.select(F.col("applicant_id").alias("mobile_number")), "mobile_number", "left_anti"
    ).select(*candidates.columns)


def prefixed_references(extract: DataFrame, candidates: DataFrame) -> DataFrame:
    """Bureau references that match a candidate only once their first ``0`` is dropped.

    The bureau join compares text exactly, so a reference sent with an extra
    leading zero silently drops the candidate.  Lists each such reference with
    the mobile number it would match, its tradeline count and the candidate rows
    affected.  References that already match a candidate exactly are left out.
    """
    refs = (
        extract.where(F.col("reference_no").startswith("0"))
        .groupBy("reference_no")
        .agg(F.count(F.lit(1)).alias("tradelines"))
        .withColumn("mobile_number", F.expr("substring(reference_no, 2)"))
    )
    mobiles = (
        candidates.where(F.col("mobile_number").isNotNull())
        .groupBy("mobile_number")
        .agg(F.count(F.lit(1)).alias("candidate_rows"))
    )
    exact = mobiles.select(F.col("mobile_number").alias("reference_no"))
    return (
        refs.join(exact, "reference_no", "left_anti")
        .join(mobiles, "mobile_number")
        .select("reference_no", "mobile_number", "tradelines", "candidate_rows")
    )


def tradeline_profile(extract: DataFrame) -> DataFrame:
    """Per (bureau_member, account_type): tradelines, readable and quarantined rows, applicants, amounts.

    Shows which reporting members and products drive the overdue and write-off
    totals, and where unreadable amounts come from.  Applicant counts are exact
    distinct counts over readable rows with a reference.
    """
    fields = {"bureau_member": "bureau_member", "account_type": "account_type", **BUREAU_FIELDS}
    raw = select_by_name(extract, fields)
    ok = _readable()
    ref = F.when(F.col("applicant_id") != F.lit(""), F.col("applicant_id"))
    parsed = raw.select(
        "bureau_member",
        "account_type",
        ok.alias("_ok"),
        F.when(ok, ref).alias("_ref"),
        *[
            F.when(ok, parse_amount(c)).alias(c)
            for c in ("overdue_amt", "writeoff_before_2y", "writeoff_last_2y", "outstanding_amt")
        ],
    )
    return parsed.groupBy("bureau_member", "account_type").agg(
        F.count(F.lit(1)).alias("tradelines"),
        F.count(F.when(~F.col("_ok"), F.lit(1))).alias("quarantined"),
        F.count_distinct("_ref").alias("applicants"),
        F.coalesce(F.sum("overdue_amt"), F.lit(0)).alias("overdue_amt"),
        (F.coalesce(F.sum("writeoff_before_2y"), F.lit(0)) + F.coalesce(F.sum("writeoff_last_2y"), F.lit(0))).alias(
            "writeoff_amt"
        ),
        F.coalesce(F.sum("outstanding_amt"), F.lit(0)).alias("outstanding_amt"),
    )


def _one_change_keys(text: str) -> Column:
    """What a text shares with every other that differs by one replaced character or one swap of neighbours.

    The text without its i-th character, and the text with its i-th and next characters in order, each with i.
    """
    cut = f"substring({text}, 1, i - 1)"
    without = f"transform(sequence(1, length({text})), i -> struct('replaced' AS change, i, {cut} AS head, substring({text}, i + 1) AS tail))"
    pair = f"array_join(array_sort(split(substring({text}, i, 2), '')), '')"
    ordered = (
        f"transform(sequence(1, length({text}) - 1), i -> "
        f"struct('swapped' AS change, i, {cut} AS head, concat({pair}, substring({text}, i + 2)) AS tail))"
    )
    return F.expr(f"CASE WHEN length({text}) > 1 THEN concat({without}, {ordered}) WHEN length({text}) = 1 THEN {without} END")


def mistyped_mobiles(unmatched: DataFrame, summary: DataFrame, taken: DataFrame, policy: BureauPolicy = BureauPolicy()) -> DataFrame:
    """Bureau applicants that a candidate without a record may be, but for one wrong digit or two swapped ones.

    Applicants whose number is in ``taken`` (mobile_number) are someone else.  Texts that differ in one place share
    the key for that place alone, so every match is found once and no two numbers are compared without reason.
    """
    numbers = unmatched.where(F.col("mobile_number").isNotNull()).select("mobile_number").distinct()
    free = summary.join(taken.select(F.col("mobile_number").alias("applicant_id")), "applicant_id", "left_anti")
    passes = ~reduce(lambda a, b: a | b, bureau_rule_columns(policy).values())
    applicants = truncate_amounts(free).select("applicant_id", passes.alias("passes"))
    keys = ["change", "i", "head", "tail"]
    left = numbers.select("mobile_number", F.inline(_one_change_keys("mobile_number")))
    right = applicants.select("applicant_id", "passes", F.inline(_one_change_keys("applicant_id")))
    found = left.join(right, keys).where(F.col("mobile_number") != F.col("applicant_id"))
    choices = F.count(F.lit(1)).over(Window.partitionBy("mobile_number"))
    return found.select("mobile_number", "applicant_id", "change", choices.alias("choices"), "passes")


EXTRACT_FIELDS = ("reference_no", "bureau_member", "account_type", "report_date", *list(BUREAU_FIELDS)[1:])


def double_reports(extract: DataFrame, percent: int = 5) -> DataFrame:
    """Applicants with loans that two bureau members both report, and their totals with such loans counted once.

    Two rows may be one loan when applicant and account type agree, the members differ, and instalment and
    outstanding amount each differ by at most ``percent`` of the larger.  Each row chooses the nearest such row;
    rows that choose each other are a pair.  Rows are compared only where both amounts fall into the same or
    neighbouring steps of a scale on which ``percent`` is one step, not with all rows of the applicant.
    """
    amount = lambda row, field: F.coalesce(parse_amount(F.col(f"{row}.{field}")), F.lit(0).cast("decimal(18,2)"))
    overdue, instalment, outstanding = list(BUREAU_FIELDS)[3:]
    readable = reduce(lambda a, b: a & b, [amount_readable(f"row.{name}") for name in list(BUREAU_FIELDS)[1:]])
    rows = extract.select(F.struct(*EXTRACT_FIELDS).alias("row")).where((F.col("row.reference_no") != "") & readable).distinct()
    rows = rows.select(
        F.col("row.reference_no").alias("applicant_id"), F.col("row.account_type").alias("kind"), "row",
        amount("row", overdue).alias("overdue"), amount("row", instalment).alias("instalment"), amount("row", outstanding).alias("outstanding"),
    )
    # A little wider than needed, so that rounding never puts near amounts two steps apart.
    step = lambda name: F.floor(F.ln(F.col(name).cast("double")) / F.lit(-log(1 - percent / 100) * 1.001))
    near = rows.where("instalment > 0 AND outstanding > 0").withColumns({"step_i": step("instalment"), "step_o": step("outstanding")})
    around = lambda name: F.explode(F.array(*[F.col(name) + d for d in (-1, 0, 1)])).alias(name)
    other = near.select("applicant_id", "kind", "step_i", around("step_o"), F.struct("row", "instalment", "outstanding").alias("other"))
    other = other.select("applicant_id", "kind", around("step_i"), "step_o", "other")
    apart = lambda name: F.abs(F.col(name) - F.col(f"other.{name}"))
    close = lambda name: 100 * apart(name) <= percent * F.greatest(F.col(name), F.col(f"other.{name}"))
    meets = near.join(other, ["applicant_id", "kind", "step_i", "step_o"]).where(
        (F.col("row.bureau_member") != F.col("other.row.bureau_member")) & close("instalment") & close("outstanding")
    )
    gap = (apart("instalment") + apart("outstanding")).alias("gap")
    chosen = meets.groupBy("applicant_id", "row").agg(F.min(F.struct(gap, F.col("other.row").alias("row"))).alias("best"))
    first = F.col("row") < F.col("best.row")
    pairs = chosen.groupBy(
        "applicant_id", F.when(first, F.col("row")).otherwise(F.col("best.row")).alias("a"), F.when(first, F.col("best.row")).otherwise(F.col("row")).alias("b")
    ).agg(F.count(F.lit(1)).alias("choices")).where("choices = 2")
    twice = lambda field: F.sum(F.least(amount("a", field), amount("b", field)))
    doubled = pairs.groupBy("applicant_id").agg(
        F.count(F.lit(1)).alias("pairs"), twice(overdue).alias("overdue_twice"), twice(outstanding).alias("outstanding_twice")
    )
    totals = rows.groupBy("applicant_id").agg(F.sum("overdue").alias("overdue_amt"), F.sum("outstanding").alias("outstanding_amt"))
    total = lambda c: c.cast("decimal(28,2)")
    return doubled.join(totals, "applicant_id").select(
        "applicant_id", "pairs",
        total(F.col("overdue_amt")).alias("overdue_amt"), total(F.col("overdue_amt") - F.col("overdue_twice")).alias("overdue_once"),
        total(F.col("outstanding_amt")).alias("outstanding_amt"),
        total(F.col("outstanding_amt") - F.col("outstanding_twice")).alias("outstanding_once"),
    )
