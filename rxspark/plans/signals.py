"""Case surveillance: changed versions, drug-reaction signals, outcome shares, reports per prescription.

Names are counted once per case before any join that pairs them, so neither repeated rows nor a
case with very many rows multiplies the work. The ``*_SQL`` constants state the same results in
DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxspark.functions.columns import parse_count
from rxspark.plans.reports import BUILD_COHORT_SQL, SERIOUS_OUTCOMES, cohort_rows, latest_case_versions
from rxspark.plans.utilization import PRESCRIPTIONS_SQL
from rxspark.sources.tables import read_table

# Starts of a product or drug name that identify each drug compared with its prescriptions.
DRUG_NAME_STARTS = {
    "ALBUTEROL": ("ALBUTEROL",),
    "DEXAMETHASONE": ("DEXAMETHA",),
    "PREDNISONE": ("PREDNISON",),
    "METHYLPREDNISOLONE": ("METHYLPRED", "A-METHA", "SOLU-MEDR", "DEPO-MEDR"),
}


def _year_quarter(date: str) -> list[Column]:
    """Year and quarter of a ``yyyymmdd`` integer."""
    month = F.floor(F.col(date) / 100).cast("int") % 100
    return [F.floor(F.col(date) / 10000).cast("int").alias("year"), F.ceil(month / 3).cast("int").alias("quarter")]


def _listed(values: str) -> Column:
    """A set of texts in ascending order, joined by commas; no set gives an empty text."""
    return F.array_join(F.array_sort(F.coalesce(F.col(values), F.array().cast("array<string>"))), ",")


def case_version_drift(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring versions of a case whose event dates or outcomes differ as sets, with both sets."""
    demo = (read_table(spark, root, "ae_demo").where(F.col("caseversion").isNotNull())
            .select("caseid", "caseversion", "primaryid", F.col("event_dt").cast("string").alias("event_dt")).distinct())
    outcomes = read_table(spark, root, "ae_outc").select("primaryid", "outc_cod").distinct()
    by_version = (demo.select("caseid", "caseversion", "primaryid").distinct().join(outcomes, "primaryid")
                  .groupBy("caseid", "caseversion").agg(F.collect_set("outc_cod").alias("outcomes")))
    versions = (demo.groupBy("caseid", "caseversion").agg(F.collect_set("event_dt").alias("dates"))
                .join(by_version, ["caseid", "caseversion"], "left")
                .select("caseid", "caseversion", _listed("dates").alias("dates"), _listed("outcomes").alias("outcomes")))
    order = Window.partitionBy("caseid").orderBy("caseversion")
    pairs = versions.withColumn("before", F.lag(F.struct("caseversion", "dates", "outcomes")).over(order))
    return (pairs.where(F.col("before").isNotNull())
            .select("caseid", F.col("before.caseversion").alias("from_version"), F.col("caseversion").alias("to_version"),
                    (F.col("before.dates") != F.col("dates")).alias("event_changed"),
                    (F.col("before.outcomes") != F.col("outcomes")).alias("outcome_changed"),
                    F.col("before.dates").alias("event_dates_before"), F.col("dates").alias("event_dates_after"),
                    F.col("before.outcomes").alias("outcomes_before"), F.col("outcomes").alias("outcomes_after"))
            .where("event_changed or outcome_changed"))


def pair_signals(drugs: DataFrame, reactions: DataFrame) -> DataFrame:
    """Disproportionality of every drug and reaction that share a case.

    Takes distinct ``(caseid, drug)`` and ``(caseid, reaction)`` rows; only cases with both count.
    The four cells of a pair's table follow from its own count, the two marginal counts and the
    number of cases, so cases without the pair are never visited.
    """
    drugs = drugs.join(reactions.select("caseid").distinct(), "caseid", "left_semi")
    reactions = reactions.join(drugs.select("caseid").distinct(), "caseid", "left_semi")
    both = drugs.join(reactions, "caseid").groupBy("drug", "reaction").agg(F.count("*").alias("a"))
    counted = (both.join(drugs.groupBy("drug").agg(F.count("*").alias("with_drug")), "drug")
               .join(reactions.groupBy("reaction").agg(F.count("*").alias("with_reaction")), "reaction")
               .crossJoin(drugs.agg(F.count_distinct("caseid").alias("n"))))
    cells = counted.select(
        "drug", "reaction", "n", "a", (F.col("with_drug") - F.col("a")).alias("b"),
        (F.col("with_reaction") - F.col("a")).alias("c"),
        (F.col("n") - F.col("with_drug") - F.col("with_reaction") + F.col("a")).alias("d"))
    a, b, c, d, n = (F.col(x).cast("double") for x in "abcdn")
    chi = F.try_divide(n * (a * d - b * c) * (a * d - b * c), (a + b) * (c + d) * (a + c) * (b + d))
    strong = (F.col("a") >= 3) & (a * (c + d) >= 2 * c * (a + b)) & (F.col("chi_squared") >= 4)
    return (cells.withColumn("chi_squared", chi)
            .select("drug", "reaction", F.col("a").alias("cases"),
                    F.try_divide(a / (a + b), F.try_divide(c, c + d)).alias("prr"),
                    F.try_divide(a * d, b * c).alias("ror"), "chi_squared",
                    F.coalesce(strong, F.lit(False)).alias("signal")))


def reaction_signals(spark: SparkSession, root: str) -> DataFrame:
    """Suspect drugs and reactions that latest case versions report together more often than expected."""
    cases = latest_case_versions(spark, root).select("primaryid", "caseid").distinct()
    drug = (read_table(spark, root, "ae_drug").where(F.col("role_cod").isin("PS", "SS"))
            .select("primaryid", F.trim(F.upper("drugname"), F.lit(" .")).alias("drug")).distinct())
    reac = read_table(spark, root, "ae_reac").select("primaryid", F.trim(F.upper("pt")).alias("reaction")).distinct()
    return pair_signals(cases.join(drug, "primaryid").select("caseid", "drug").distinct(),
                        cases.join(reac, "primaryid").select("caseid", "reaction").distinct())


def clean_name(name: str) -> Column:
    """A drug name in upper case without blanks and dots at its ends."""
    return F.trim(F.upper(name), F.lit(" ."))


def fatal_drug_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of drugs that share a case, with the share of fatal cases for both and for either without the other.

    Cases without the pair are never visited: their counts are each drug's own less those of the pair.
    """
    reports = latest_case_versions(spark, root).select("primaryid", "caseid").distinct()
    died = read_table(spark, root, "ae_outc").where("outc_cod = 'DE'").select("primaryid").distinct()
    fatal = reports.join(died, "primaryid").select("caseid").distinct().withColumn("fatal", F.lit(1))
    drugs = read_table(spark, root, "ae_drug").select("primaryid", clean_name("drugname").alias("drug")).distinct()
    taken = (reports.join(drugs, "primaryid").select("caseid", "drug").distinct()
             .join(fatal, "caseid", "left").fillna(0, subset=["fatal"]))
    single = taken.groupBy("drug").agg(F.count("*").alias("n"), F.sum("fatal").alias("died"))
    pairs = (taken.toDF("caseid", "drug_a", "fatal").join(taken.toDF("caseid", "drug_b", "_"), "caseid").where("drug_a < drug_b")
             .groupBy("drug_a", "drug_b").agg(F.count("*").alias("cases"), F.sum("fatal").alias("deaths"))
             .withColumn("rate", F.col("deaths") / F.col("cases")))
    for side in "ab":
        alone = F.try_divide(F.col("died") - F.col("deaths"), F.col("n") - F.col("cases"))
        pairs = pairs.join(single.withColumnRenamed("drug", f"drug_{side}"), f"drug_{side}") \
            .withColumn(f"rate_{side}", alone).drop("n", "died")
    above = [F.col("rate") > F.coalesce(f"rate_{side}", F.lit(0.0)) for side in "ab"]
    return pairs.select("drug_a", "drug_b", "cases", "deaths", "rate", "rate_a", "rate_b",
                        ((F.col("cases") >= 3) & above[0] & above[1]).alias("signal"))


def surveillance_cube(spark: SparkSession, root: str) -> DataFrame:
    """Nationwide cases by quarter, drug, sex and outcome with every subtotal, for a dashboard to read.

    A dimension that a subtotal spans shows ``all``; an unknown value shows ``missing``.
    """
    year, quarter = _year_quarter("fda_dt")
    reports = (latest_case_versions(spark, root).where("occr_country = 'US'")
               .select("primaryid", "caseid", F.concat(year, F.lit("Q"), quarter).alias("quarter"), "sex").distinct())
    drugs = read_table(spark, root, "ae_drug").select("primaryid", clean_name("drugname").alias("drug")).distinct()
    outcomes = read_table(spark, root, "ae_outc").select("primaryid", F.col("outc_cod").alias("outcome")).distinct()
    dimensions = ["quarter", "drug", "sex", "outcome"]
    cells = (reports.join(drugs, "primaryid", "left").join(outcomes, "primaryid", "left").select(*dimensions, "caseid")
             .fillna("missing", subset=dimensions).distinct())
    return cells.cube(*dimensions).agg(F.count_distinct("caseid").alias("cases")).fillna("all", subset=dimensions)


def _full_date(number: str) -> Column:
    """The date of a ``yyyymmdd`` integer; NULL for an incomplete or impossible one."""
    text = F.col(number).cast("string")
    return F.when(F.length(text) == 8, F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))


def time_to_onset(spark: SparkSession, root: str) -> DataFrame:
    """Days from the start of a suspected drug to the adverse event: exact quartiles per drug over its cases.

    The quartiles come from counts per number of days, so a very common drug takes no more memory than others.
    """
    events = latest_case_versions(spark, root).select("primaryid", "caseid", _full_date("event_dt").alias("event")).dropna()
    drugs = (read_table(spark, root, "ae_drug").where(F.col("role_cod").isin("PS", "SS"))
             .select("primaryid", "drug_seq", clean_name("drugname").alias("drug")))
    starts = (read_table(spark, root, "ae_ther")
              .select("primaryid", F.col("dsg_drug_seq").alias("drug_seq"), _full_date("start_dt").alias("start")).dropna())
    onsets = (events.join(drugs, "primaryid").join(starts, ["primaryid", "drug_seq"])
              .select("caseid", "drug", F.date_diff("event", "start").alias("days")).where("days >= 0")
              .groupBy("caseid", "drug").agg(F.min("days").alias("days")))
    found = onsets.groupBy("drug").agg(F.count("*").alias("cases"), F.percentile("days", [0.25, 0.5, 0.75]).alias("q"),
                                       F.avg((F.col("days") <= 30).cast("int")).alias("within_30_days"))
    return found.select("drug", "cases", *[F.col("q")[i].alias(n) for i, n in enumerate(("q1", "median", "q3"))], "within_30_days")


def serious_outcome_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of cohort cases that died or were hospitalised, per drug name and quarter of receipt."""
    rows = cohort_rows(spark, root).select("drugname", *_year_quarter("fda_dt"), "caseid", "outc_cod")
    cases = rows.groupBy("drugname", "year", "quarter", "caseid").agg(
        F.max(F.coalesce(F.col("outc_cod").isin(list(SERIOUS_OUTCOMES)), F.lit(False))).alias("serious"))
    rates = cases.groupBy("drugname", "year", "quarter").agg(F.count("*").alias("cases"),
                                                             F.count_if("serious").alias("serious_cases"))
    return rates.withColumn("serious_share", F.col("serious_cases") / F.col("cases"))


def drug_of(name: str) -> Column:
    """The drug whose known name starts fit a trimmed, upper-cased name; NULL for any other."""
    text = F.trim(F.upper(F.col(name)))
    return F.coalesce(*[F.when(text.startswith(start), F.lit(drug))
                        for drug, starts in DRUG_NAME_STARTS.items() for start in starts])


def reports_per_prescription(spark: SparkSession, root: str) -> DataFrame:
    """US cases and deaths per 100,000 Medicaid prescriptions, per steroid or inhaler drug and quarter."""
    use = read_table(spark, root, "utilization").select("product_name", "state", "year", "quarter", "number_of_prescriptions")
    period = ["year", "quarter"]
    reported = read_table(spark, root, "ae_demo").select(*_year_quarter("fda_dt")).distinct()
    grid = use.select(*period).distinct().join(reported, period, "left_semi") \
        .withColumn("drug", F.explode(F.array(*[F.lit(d) for d in DRUG_NAME_STARTS])))
    filled = (use.where("state <> 'XX'").withColumn("drug", drug_of("product_name")).where("drug is not null")
              .groupBy("drug", *period).agg(F.sum(parse_count("number_of_prescriptions")).cast("bigint").alias("prescriptions")))
    reports = (latest_case_versions(spark, root).where("occr_country = 'US'")
               .select("primaryid", "caseid", *_year_quarter("fda_dt")).distinct())
    drugs = (read_table(spark, root, "ae_drug").select("primaryid", drug_of("drugname").alias("drug"))
             .where("drug is not null").distinct())
    died = read_table(spark, root, "ae_outc").where("outc_cod = 'DE'").select("primaryid").distinct().withColumn("died", F.lit(True))
    cases = (reports.join(drugs, "primaryid").join(died, "primaryid", "left")
             .groupBy("drug", *period, "caseid").agg(F.max(F.coalesce("died", F.lit(False))).alias("died"))
             .groupBy("drug", *period).agg(F.count("*").alias("cases"), F.count_if("died").alias("deaths")))
    joined = grid.join(filled, ["drug", *period], "left").join(cases, ["drug", *period], "left") \
        .fillna(0, subset=["cases", "deaths"])
    rate = {f"{c}_per_100k": F.when(F.col("prescriptions") > 0, F.col(c) * 100000.0 / F.col("prescriptions"))
            for c in ("cases", "deaths")}
    return joined.select("drug", *period, "prescriptions", "cases", "deaths", *[e.alias(n) for n, e in rate.items()])


CASE_VERSION_DRIFT_SQL = """
WITH v AS (SELECT d.caseid, d.caseversion AS version,
                  coalesce(string_agg(DISTINCT d.event_dt::VARCHAR, ',' ORDER BY d.event_dt::VARCHAR), '') AS dates,
                  coalesce(string_agg(DISTINCT o.outc_cod, ',' ORDER BY o.outc_cod), '') AS outcomes
           FROM ae_demo d LEFT JOIN ae_outc o USING (primaryid) WHERE d.caseversion IS NOT NULL GROUP BY 1, 2),
     p AS (SELECT *, lag(version) OVER w AS v0, lag(dates) OVER w AS d0, lag(outcomes) OVER w AS o0
           FROM v WINDOW w AS (PARTITION BY caseid ORDER BY version))
SELECT caseid, v0 AS from_version, version AS to_version, d0 <> dates AS event_changed, o0 <> outcomes AS outcome_changed,
       d0 AS event_dates_before, dates AS event_dates_after, o0 AS outcomes_before, outcomes AS outcomes_after
FROM p WHERE v0 IS NOT NULL AND (d0 <> dates OR o0 <> outcomes)
"""

_LATEST_SQL = """latest AS (SELECT * FROM ae_demo
    QUALIFY caseversion = max(caseversion) OVER (PARTITION BY caseid))"""

REACTION_SIGNALS_SQL = f"""
WITH {_LATEST_SQL},
 d0 AS (SELECT DISTINCT caseid, trim(upper(drugname), ' .') AS drug FROM latest JOIN
        (SELECT primaryid, drugname FROM ae_drug WHERE role_cod IN ('PS', 'SS')) USING (primaryid)),
 r0 AS (SELECT DISTINCT caseid, trim(upper(pt)) AS reaction FROM latest JOIN
        (SELECT primaryid, pt FROM ae_reac) USING (primaryid)),
 d AS (SELECT * FROM d0 WHERE caseid IN (SELECT caseid FROM r0)),
 r AS (SELECT * FROM r0 WHERE caseid IN (SELECT caseid FROM d0)),
 t AS (SELECT count(DISTINCT caseid)::DOUBLE AS n FROM d),
 nd AS (SELECT drug, count(*) AS k FROM d GROUP BY 1),
 nr AS (SELECT reaction, count(*) AS k FROM r GROUP BY 1),
 ab AS (SELECT drug, reaction, count(*) AS a FROM d JOIN r USING (caseid) GROUP BY 1, 2),
 cell AS (SELECT drug, reaction, n, a::DOUBLE AS a, (nd.k - a)::DOUBLE AS b, (nr.k - a)::DOUBLE AS c, n - nd.k - nr.k + a AS d
          FROM ab JOIN nd USING (drug) JOIN nr USING (reaction), t),
 x AS (SELECT *, n * (a*d - b*c) * (a*d - b*c) / nullif((a+b) * (c+d) * (a+c) * (b+d), 0) AS chi FROM cell)
SELECT drug, reaction, a::BIGINT AS cases, (a / (a+b)) / nullif(c / nullif(c+d, 0), 0) AS prr,
       a*d / nullif(b*c, 0) AS ror, chi AS chi_squared,
       coalesce(a >= 3 AND a*(c+d) >= 2*c*(a+b) AND chi >= 4, false) AS signal FROM x
"""

FATAL_DRUG_PAIRS_SQL = f"""
WITH {_LATEST_SQL},
 t AS (SELECT DISTINCT caseid, trim(upper(drugname), ' .') AS drug, caseid IN (SELECT caseid FROM latest WHERE primaryid IN
              (SELECT primaryid FROM ae_outc WHERE outc_cod = 'DE')) AS fatal
       FROM latest JOIN (SELECT primaryid, drugname FROM ae_drug) USING (primaryid)),
 s AS (SELECT drug, count(*) AS n, count(*) FILTER (fatal) AS d FROM t GROUP BY 1),
 p AS (SELECT a.drug AS drug_a, b.drug AS drug_b, count(*) AS cases, count(*) FILTER (a.fatal) AS deaths
       FROM t a JOIN t b ON a.caseid = b.caseid AND a.drug < b.drug GROUP BY 1, 2),
 r AS (SELECT p.*, deaths / cases AS rate, (x.d - deaths) / nullif(x.n - cases, 0) AS rate_a,
              (y.d - deaths) / nullif(y.n - cases, 0) AS rate_b
       FROM p JOIN s x ON x.drug = drug_a JOIN s y ON y.drug = drug_b)
SELECT *, cases >= 3 AND rate > coalesce(rate_a, 0) AND rate > coalesce(rate_b, 0) AS signal FROM r
"""

SURVEILLANCE_CUBE_SQL = f"""
WITH {_LATEST_SQL},
 c AS (SELECT l.caseid, (fda_dt // 10000) || 'Q' || ((fda_dt // 100 % 100 + 2) // 3) AS quarter,
              coalesce(trim(upper(drugname), ' .'), 'missing') AS drug, coalesce(sex, 'missing') AS sex,
              coalesce(outc_cod, 'missing') AS outcome
       FROM latest l LEFT JOIN ae_drug d ON d.primaryid = l.primaryid LEFT JOIN ae_outc o ON o.primaryid = l.primaryid
       WHERE occr_country = 'US')
SELECT coalesce(quarter, 'all') AS quarter, coalesce(drug, 'all') AS drug, coalesce(sex, 'all') AS sex,
       coalesce(outcome, 'all') AS outcome, count(DISTINCT caseid) AS cases FROM c GROUP BY CUBE (c.quarter, c.drug, c.sex, c.outcome)
"""

TIME_TO_ONSET_SQL = f"""
WITH {_LATEST_SQL},
 o AS (SELECT l.caseid, trim(upper(drugname), ' .') AS drug, min(date_diff('day', s, e)) AS days
       FROM (SELECT primaryid, caseid, try_strptime(event_dt::VARCHAR, '%Y%m%d') AS e FROM latest WHERE event_dt >= 10000000) l
       JOIN ae_drug d ON d.primaryid = l.primaryid AND role_cod IN ('PS', 'SS')
       JOIN (SELECT primaryid, dsg_drug_seq, try_strptime(start_dt::VARCHAR, '%Y%m%d') AS s FROM ae_ther WHERE start_dt >= 10000000) t
         ON t.primaryid = l.primaryid AND dsg_drug_seq = drug_seq
       WHERE date_diff('day', s, e) >= 0 GROUP BY 1, 2)
SELECT drug, count(*) AS cases, quantile_cont(days, 0.25) AS q1, quantile_cont(days, 0.5) AS median,
       quantile_cont(days, 0.75) AS q3, avg((days <= 30)::INT) AS within_30_days FROM o GROUP BY 1
"""

SERIOUS_OUTCOME_RATES_SQL = f"""
SELECT drugname, fda_dt // 10000 AS year, (fda_dt // 100 % 100 + 2) // 3 AS quarter, count(DISTINCT caseid) AS cases,
       count(DISTINCT caseid) FILTER (outc_cod IN ('DE', 'HO')) AS serious_cases,
       count(DISTINCT caseid) FILTER (outc_cod IN ('DE', 'HO')) / count(DISTINCT caseid) AS serious_share
FROM ({BUILD_COHORT_SQL}) GROUP BY 1, 2, 3
"""

_DRUG_PATTERNS = {drug: "|".join(starts) for drug, starts in DRUG_NAME_STARTS.items()}
_DRUGS_SQL = "drugs(drug, pattern) AS (VALUES " + ", ".join(f"('{d}', '^({p})')" for d, p in _DRUG_PATTERNS.items()) + ")"

REPORTS_PER_PRESCRIPTION_SQL = f"""
WITH {_DRUGS_SQL}, {_LATEST_SQL},
 q AS (SELECT DISTINCT year, quarter FROM utilization INTERSECT
       SELECT fda_dt // 10000, (fda_dt // 100 % 100 + 2) // 3 FROM ae_demo),
 u AS (SELECT drug, year, quarter, sum({PRESCRIPTIONS_SQL})::BIGINT AS prescriptions FROM utilization
       JOIN drugs ON regexp_matches(trim(upper(product_name)), pattern) WHERE state <> 'XX' GROUP BY 1, 2, 3),
 c AS (SELECT drug, l.fda_dt // 10000 AS year, (l.fda_dt // 100 % 100 + 2) // 3 AS quarter, count(DISTINCT l.caseid) AS cases,
              count(DISTINCT l.caseid) FILTER (l.primaryid IN (SELECT primaryid FROM ae_outc WHERE outc_cod = 'DE')) AS deaths
       FROM latest l JOIN ae_drug d ON l.primaryid = d.primaryid
       JOIN drugs ON regexp_matches(trim(upper(drugname)), pattern) WHERE occr_country = 'US' GROUP BY 1, 2, 3)
SELECT drug, year, quarter, prescriptions, coalesce(cases, 0) AS cases, coalesce(deaths, 0) AS deaths,
       CASE WHEN prescriptions > 0 THEN coalesce(cases, 0) * 100000.0 / prescriptions END::DOUBLE AS cases_per_100k,
       CASE WHEN prescriptions > 0 THEN coalesce(deaths, 0) * 100000.0 / prescriptions END::DOUBLE AS deaths_per_100k
FROM q CROSS JOIN drugs LEFT JOIN u USING (drug, year, quarter) LEFT JOIN c USING (drug, year, quarter)
"""
