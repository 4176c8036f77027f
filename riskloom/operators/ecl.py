"""IFRS 9 expected credit loss: staging, PD term structure, exposure and discounting.

Everything per loan is a projection: the discounted month-by-month sums have closed
forms (geometric series), so computing the provision needs no month expansion and no
shuffle beyond the join of scores to loans and the final tiny group-by stage. The
month-level curves (marginal PD, cumulative PD, balance) expand each loan with
``sequence`` because their output has one row per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import freeze, materialize, scalar
from ..sources.scores import current_scores

STAGE_NAMES = {1: "Stage 1 - Performing", 2: "Stage 2 - Underperforming",
               3: "Stage 3 - Credit-impaired"}


def pd_from_scores(scores: DataFrame, loans: DataFrame, model: str = "pd_logistic") -> DataFrame:
    """Loans with the current score of ``model``: pd_12m = score, pd_origination = baseline.

    Loans without a score are left out.
    """
    cur = (current_scores(scores, [model])
           .select(F.col("entity_id").alias("loan_id"), F.col("score").alias("pd_12m"),
                   F.col("baseline_score").alias("pd_origination")))
    return loans.join(cur, on="loan_id", how="inner")


def stage_column(pd_12m="pd_12m", pd_origination="pd_origination", sicr_ratio: float = 2.0):
    """IFRS 9 stage: 3 when defaulted; 2 on a significant PD increase or 2+ delinquencies; else 1.

    A missing origination PD counts as no increase. The ratio floors the origination PD at 1e-6.
    """
    ratio = F.col(pd_12m) / F.greatest(F.col(pd_origination), F.lit(1e-6))
    sicr = F.coalesce(F.col(pd_origination).isNotNull() & (ratio >= F.lit(sicr_ratio)), F.lit(False))
    return (F.when(F.col("default_flag") == 1, F.lit(3))
            .when(sicr | (F.col("num_delinquencies_2y") >= 2), F.lit(2))
            .otherwise(F.lit(1))).cast("int")


def ifrs9_stage(loans_with_pd: DataFrame, sicr_ratio: float = 2.0) -> DataFrame:
    """(loan_id, pd_12m, pd_origination, stage) for loans that carry PD columns."""
    return loans_with_pd.select("loan_id", "pd_12m", "pd_origination",
                                stage_column(sicr_ratio=sicr_ratio).alias("stage"))


def segment_lgd_lookup(loans: DataFrame):
    """(per-purpose mean LGD relation, overall mean LGD) over defaults with a realised loss.

    The relation is checkpointed: Spark broadcasts it by its measured size, and can split the join
    of a frequent purpose otherwise.
    """
    defaults = loans.where((F.col("default_flag") == 1) & F.col("loss_given_default").isNotNull()
                           & ~F.isnan("loss_given_default"))
    overall = scalar(defaults.agg(F.avg("loss_given_default")))
    return materialize(defaults.groupBy("loan_purpose").agg(F.avg("loss_given_default").alias("__seg_lgd"))), overall


def with_segment_lgd(df: DataFrame, seg: DataFrame, overall) -> DataFrame:
    """Add lgd (segment mean, else overall mean) and lgd_source to rows carrying loan_purpose."""
    joined = df.join(seg, on="loan_purpose", how="left")
    return (joined
            .withColumn("lgd", F.coalesce(F.col("__seg_lgd"), F.lit(overall).cast("double")))
            .withColumn("lgd_source", F.when(F.col("__seg_lgd").isNotNull(), F.lit("segment"))
                        .otherwise(F.lit("overall")))
            .drop("__seg_lgd"))


def segment_lgd(loans: DataFrame) -> DataFrame:
    """(loan_id, loan_purpose, lgd, source): mean realised LGD of the loan's purpose,
    else of all defaults ('segment' or 'overall')."""
    seg, overall = segment_lgd_lookup(loans)
    out = with_segment_lgd(loans.select("loan_id", "loan_purpose"), seg, overall)
    return out.select("loan_id", "loan_purpose", "lgd", F.col("lgd_source").alias("source"))


def _hazard(pd_col):
    return 1 - F.pow(1 - pd_col, F.lit(1.0 / 12.0))


def _months(df: DataFrame, term_col: str = "term_months"):
    return F.explode(F.sequence(F.lit(1), F.col(term_col))).alias("month")


def marginal_pd_curve(loans_with_pd: DataFrame) -> DataFrame:
    """(loan_id, month, marginal_pd): m_t = h (1 - h)^(t - 1), h the monthly hazard of pd_12m."""
    base = loans_with_pd.select("loan_id", "pd_12m", _months(loans_with_pd))
    h = _hazard(F.col("pd_12m"))
    return base.select("loan_id", F.col("month").cast("int"),
                       (h * F.pow(1 - h, F.col("month") - 1)).alias("marginal_pd"))


def cumulative_pd_curve(loans_with_pd: DataFrame) -> DataFrame:
    """(loan_id, month, cumulative_pd): 1 - (1 - pd_12m)^(t / 12)."""
    base = loans_with_pd.select("loan_id", "pd_12m", _months(loans_with_pd))
    return base.select("loan_id", F.col("month").cast("int"),
                       (1 - F.pow(1 - F.col("pd_12m"), F.col("month") / 12.0)).alias("cumulative_pd"))


def lifetime_pd_by_stage(staged: DataFrame) -> DataFrame:
    """(stage, month, n_loans, n_running, mean_cumulative_pd) from (stage, pd_12m, term_months).

    Months run to the longest term. A loan keeps its last cumulative PD after its term.
    """
    last = scalar(staged.agg(F.max("term_months"))) or 0
    month = F.explode(F.sequence(F.lit(1), F.lit(last))).alias("month")
    if not last:
        month = F.explode(F.array().cast("array<int>")).alias("month")
    at = F.least("month", "term_months")
    return (staged.select("stage", "pd_12m", "term_months", month)
            .groupBy("stage", "month").agg(
                F.count(F.lit(1)).alias("n_loans"), F.count_if(F.col("term_months") >= F.col("month")).alias("n_running"),
                F.avg(1 - F.pow(1 - F.col("pd_12m"), at / 12.0)).alias("mean_cumulative_pd")))


def _balance(amount, rate_pct, term, t):
    """Opening balance in month t of a level-payment loan (closed form of the amortisation)."""
    r = rate_pct / 1200.0
    growth = F.pow(1 + r, term)
    amortised = amount * (growth - F.pow(1 + r, t - 1)) / (growth - 1)
    straight = amount * (1 - (t - 1) / term)
    return F.when(r == 0, straight).otherwise(amortised)


def ead_schedule(loans: DataFrame) -> DataFrame:
    """(loan_id, month, ead): opening balance of every month of the term, month 1 being the amount."""
    base = loans.select("loan_id", "loan_amount", "interest_rate", "term_months", _months(loans))
    return base.select("loan_id", F.col("month").cast("int"),
                       _balance(F.col("loan_amount"), F.col("interest_rate"), F.col("term_months"),
                                F.col("month")).alias("ead"))


def _geometric(x, T):
    """sum_{j=0}^{T-1} x^j, with a series form where x is within 1e-7 of 1."""
    near = T * (1 + (T - 1) / 2.0 * (x - 1))
    return F.when(F.abs(1 - x) < 1e-7, near).otherwise((1 - F.pow(x, T)) / (1 - x))


def _geometric_weighted(x, T):
    """sum_{j=0}^{T-1} j x^j, with a second-order series where x is within 1e-5 of 1."""
    e = x - 1
    s1 = T * (T - 1) / 2.0
    s2 = (T - 1) * T * (2 * T - 1) / 6.0
    s3 = s1 * s1
    near = s1 + e * s2 + e * e / 2.0 * (s3 - s2)
    exact = x * (1 - T * F.pow(x, T - 1) + (T - 1) * F.pow(x, T)) / ((1 - x) * (1 - x))
    return F.when(F.abs(e) < 1e-5, near).otherwise(exact)


def discounted_loss_sum(pd_12m, amount, rate_pct, term, months, discount_rate: float):
    """sum_{t=1}^{months} m_t * B_t * (1 + d)^(-t/12) in closed form.

    With q = (1 - pd)^(1/12) (so m_t = (1 - q) q^(t-1)), g = 1 + r, G = g^n and the monthly
    discount w = (1 + d)^(-1/12), the level-payment balance B_t = A (G - g^(t-1)) / (G - 1)
    turns the sum into two geometric series:
    (1 - q) A w / (G - 1) * [G * S(q w) - S(q g w)], S(x) = sum_{j<months} x^j.
    A zero rate has the straight-line balance A (1 - (t-1)/n) instead. Everything is plain
    arithmetic, so it stays inside generated code (no per-month lambda).
    """
    q = F.pow(1 - pd_12m, F.lit(1.0 / 12.0))
    h = 1 - q
    w = F.lit((1.0 + discount_rate) ** (-1.0 / 12.0))
    r = rate_pct / 1200.0
    g = 1 + r
    G = F.pow(g, term)
    T = months.cast("double")
    amortised = h * amount * w / (G - 1) * (G * _geometric(q * w, T) - _geometric(q * g * w, T))
    straight = h * amount * w * (_geometric(q * w, T) - _geometric_weighted(q * w, T) / term)
    return F.when(r == 0, straight).otherwise(amortised)


def ecl_columns(stage: Column, pd_12m: Column, discount_rate: float = 0.05) -> tuple[Column, Column, Column]:
    """12-month, lifetime and own expected credit loss of a row with lgd, loan_amount, interest_rate
    and term_months.

    The first two discount m_t * B_t at (1 + d)^(-t/12) over min(12, n) and n months. A loan's own
    loss is the 12-month one in stage 1, the lifetime one in stage 2, and lgd * amount in stage 3.
    """
    amount, rate, term, lgd = (F.col(c) for c in ("loan_amount", "interest_rate", "term_months", "lgd"))
    year = lgd * discounted_loss_sum(pd_12m, amount, rate, term, F.least(term, F.lit(12)), discount_rate)
    life = lgd * discounted_loss_sum(pd_12m, amount, rate, term, term, discount_rate)
    return year, life, F.when(stage == 3, lgd * amount).when(stage == 2, life).otherwise(year)


def loan_ecl(staged: DataFrame, discount_rate: float = 0.05) -> DataFrame:
    """Per-loan expected credit loss.

    ``staged`` needs loan_id, stage, pd_12m, lgd, loan_amount, interest_rate and term_months. The month
    sums are closed forms (``discounted_loss_sum``), so each loan costs a few arithmetic operations
    whatever its term.
    """
    year, life, own = ecl_columns(F.col("stage"), F.col("pd_12m"), discount_rate)
    return staged.select("loan_id", "stage", "pd_12m", "lgd", F.col("loan_amount").alias("exposure"),
                         year.alias("ecl_12m"), life.alias("ecl_lifetime"), own.alias("ecl"))


#: Weight and factor on the 12-month PD of each scenario.
SCENARIOS = {"baseline": (0.4, 1.0), "upside": (0.3, 0.8), "downside": (0.3, 1.25)}


def ecl_scenarios(staged: DataFrame, scenarios: dict[str, tuple[float, float]] = SCENARIOS,
                  discount_rate: float = 0.05) -> DataFrame:
    """Provision per scenario and stage, and the weighted total of all scenarios.

    All scenarios are summed in one pass over the loans; their stage stays the same in each.
    """
    def loss(factor: float) -> Column:
        changed = F.col("pd_12m") * factor
        return ecl_columns(F.col("stage"), F.when(changed > 1, 1.0).otherwise(changed), discount_rate)[2]

    per_stage = staged.groupBy("stage").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("loan_amount").alias("exposure"),
        *[F.sum(loss(factor)).alias(f"ecl_{name}") for name, (_, factor) in scenarios.items()])
    found = [(name, weight, F.col(f"ecl_{name}")) for name, (weight, _) in scenarios.items()]
    found.append(("weighted", 1.0, sum((weight * ecl for _, weight, ecl in found), F.lit(0.0))))
    rows = F.array(*[F.struct(F.lit(name).alias("scenario"), F.lit(weight).alias("weight"), ecl.alias("ecl"))
                     for name, weight, ecl in found])
    return per_stage.select("stage", "n_loans", "exposure", F.inline(rows)).select(
        "scenario", "stage", "weight", "n_loans", "exposure", "ecl",
        F.try_divide("ecl", "exposure").alias("coverage_ratio"))


def ecl_movement(loans: DataFrame, scores: DataFrame, opening: dt.date, closing: dt.date, model: str = "pd_logistic",
                 discount_rate: float = 0.05) -> DataFrame:
    """Loans and provision by stage on the opening and on the closing date.

    On each date a loan has its latest score up to the end of that day. Loans without a score on the
    closing date are left out; those without one on the opening date only are new, in stage 0.
    """
    latest = F.struct("scored_at", "score_id", "score", "baseline_score")

    def until(day: dt.date) -> Column:
        return F.col("scored_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")

    both = scores.where((F.col("model_name") == model) & until(max(opening, closing))).groupBy("entity_id").agg(
        F.max(F.when(until(opening), latest)).alias("before"), F.max(F.when(until(closing), latest)).alias("after"))
    scored = loans.join(both.where("after IS NOT NULL").withColumnRenamed("entity_id", "loan_id"), "loan_id")
    staged = with_segment_lgd(scored, *segment_lgd_lookup(loans)).withColumns({
        f"{at}_stage": stage_column(f"{at}.score", f"{at}.baseline_score") for at in ("before", "after")})
    ecl = {at: ecl_columns(F.col(f"{at}_stage"), F.col(f"{at}.score"), discount_rate)[2] for at in ("before", "after")}
    new = F.col("before").isNull()
    rows = staged.select(F.when(new, 0).otherwise(F.col("before_stage")).cast("int").alias("opening_stage"),
                         F.col("after_stage").alias("closing_stage"), "loan_amount",
                         F.when(new, 0.0).otherwise(ecl["before"]).alias("opening"), ecl["after"].alias("closing"))
    return rows.groupBy("opening_stage", "closing_stage").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("loan_amount").alias("exposure"), F.sum("opening").alias("opening_ecl"),
        F.sum("closing").alias("closing_ecl"), F.sum(F.col("closing") - F.col("opening")).alias("change"))


def staged_loans(loans: DataFrame, scores: DataFrame, sicr_ratio: float = 2.0, model: str = "pd_logistic") -> DataFrame:
    """Every scored loan with its current PD, stage and LGD."""
    staged = pd_from_scores(scores, loans, model).withColumn("stage", stage_column(sicr_ratio=sicr_ratio))
    return with_segment_lgd(staged, *segment_lgd_lookup(loans))


def provision(loans: DataFrame, scores: DataFrame, discount_rate: float = 0.05,
              sicr_ratio: float = 2.0, model: str = "pd_logistic") -> DataFrame:
    """Per-loan ECL of every scored loan from the score log and the loan book."""
    return loan_ecl(staged_loans(loans, scores, sicr_ratio, model), discount_rate)


def _stage_name():
    c = F.col("stage")
    out = F.when(c == 1, F.lit(STAGE_NAMES[1]))
    for k in (2, 3):
        out = out.when(c == k, F.lit(STAGE_NAMES[k]))
    return out


def ecl_stage_summary(ecl: DataFrame) -> DataFrame:
    """Per stage: n_loans, exposure, ecl, coverage_ratio = ecl/exposure, pct_of_book by count."""
    per_stage = freeze(ecl.groupBy("stage").agg(F.count(F.lit(1)).alias("n_loans"),
                                                F.sum("exposure").alias("exposure"),
                                                F.sum("ecl").alias("ecl")), 16)
    book = scalar(per_stage.agg(F.sum("n_loans")))
    return per_stage.select(
        F.col("stage").cast("int"), _stage_name().alias("stage_name"), "n_loans", "exposure", "ecl",
        F.try_divide(F.col("ecl"), F.col("exposure")).alias("coverage_ratio"),
        F.try_divide(F.col("n_loans"), F.lit(book)).cast("double").alias("pct_of_book"))


def ecl_portfolio_totals(ecl: DataFrame) -> DataFrame:
    """Per stage and for the whole book (stage NULL): loans, exposure, ecl, coverage, share of ECL."""
    rolled = freeze(ecl.rollup("stage").agg(F.count(F.lit(1)).alias("n_loans"),
                                            F.sum("exposure").alias("exposure"),
                                            F.sum("ecl").alias("ecl"),
                                            F.grouping("stage").alias("__total")), 16)
    total_ecl = scalar(rolled.where(F.col("__total") == 1).select("ecl"))
    share = (F.lit(None).cast("double") if not total_ecl
             else (F.col("ecl") / F.lit(float(total_ecl))))
    return rolled.select(
        F.col("stage").cast("int"), "n_loans", "exposure", "ecl",
        F.try_divide(F.col("ecl"), F.col("exposure")).alias("coverage"),
        share.alias("share_of_ecl"))
