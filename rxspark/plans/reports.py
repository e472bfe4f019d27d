"""Adverse-event report jobs: counts, latest case versions and the corticosteroid cohort.

Tables: ``ae_demo`` (one row per report, i.e. case version), ``ae_drug``, ``ae_reac``,
``ae_outc``, ``ae_ther`` and ``ae_indi``; ``primaryid`` names a report and ``caseid`` a case.
Every job takes ``(spark, root)`` with ``root`` the folder holding the tables.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.functions.columns import age_in_years, recode, weight_in_lbs, zero_to_null
from rxspark.operators import relational as rel
from rxspark.session import run_folder
from rxspark.sources import files
from rxspark.sources.tables import ALL_TABLES, read_table

# Drug names of the corticosteroid cohort, exactly as reported (trailing dots included).
COHORT_DRUGS = ("DEXAMETHASONE.", "PREDNISONE", "PREDNISONE.", "METHYLPREDNISOLONE.")
# Drug names of the albuterol and corticosteroid outcome count.
STEROID_OUTCOME_DRUGS = ("ALBUTEROL.", "DEXAMETHASONE.", "PREDNISONE", "METHYLPREDNISOLONE")
# Serious outcomes: hospitalisation and death.
SERIOUS_OUTCOMES = ("HO", "DE")

DEMO_COLUMNS = ("primaryid", "caseid", "caseversion", "i_f_code", "event_dt", "mfr_dt",
                "init_fda_dt", "fda_dt", "rept_cod", "auth_num", "mfr_num", "mfr_sndr",
                "lit_ref", "age", "age_cod", "age_grp", "sex", "e_sub", "wt", "wt_cod",
                "rept_dt", "to_mfr", "occp_cod", "reporter_country", "occr_country")
DRUG_COLUMNS = ("drug_seq", "role_cod", "drugname", "prod_ai", "val_vbm", "route", "dose_vbm",
                "cum_dose_chr", "cum_dose_unit", "dechal", "rechal", "lot_num", "exp_dt",
                "nda_num", "dose_amt", "dose_unit", "dose_form", "dose_freq")
REAC_COLUMNS = ("pt", "drug_rec_act")
OUTC_COLUMNS = ("outc_cod",)
THER_COLUMNS = ("dsg_drug_seq", "start_dt", "end_dt", "dur", "dur_cod")
COHORT_COLUMNS = (DEMO_COLUMNS + ("last_case_version",) + DRUG_COLUMNS + REAC_COLUMNS
                  + OUTC_COLUMNS + THER_COLUMNS)


def outcome_report_counts(spark: SparkSession, root: str) -> DataFrame:
    """Outcome rows per outcome code."""
    return rel.count_by(read_table(spark, root, "ae_outc"), ["outc_cod"])


def reports_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Reports (rows with a case id, all versions) per country of occurrence."""
    demo = read_table(spark, root, "ae_demo")
    return rel.count_by(demo, ["occr_country"], "reports", counted=F.col("caseid"))


def reaction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per reaction term, terms exactly as given."""
    return rel.count_by(read_table(spark, root, "ae_reac"), ["pt"])


def drug_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Joined drug x hospitalisation rows per drug name and active ingredient, counted without forming the pairs."""
    drug = read_table(spark, root, "ae_drug").select("primaryid", "drugname", "prod_ai")
    outc = read_table(spark, root, "ae_outc").where(F.col("outc_cod") == "HO")
    return rel.count_join_pairs(drug, outc, "primaryid", ["drugname", "prod_ai"], ["outc_cod"])


def steroid_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Joined outcome rows per outcome code for albuterol and three corticosteroids."""
    drug = read_table(spark, root, "ae_drug").where(F.col("drugname").isin(list(STEROID_OUTCOME_DRUGS)))
    return rel.count_join_pairs(drug, read_table(spark, root, "ae_outc"), "primaryid", ["drugname"], ["outc_cod"])


def normalize_age_weight(spark: SparkSession, root: str) -> DataFrame:
    """Age in years and weight in pounds per report; zero or unknown-unit results are NULL."""
    demo = read_table(spark, root, "ae_demo")
    return demo.select(
        "primaryid", "caseid",
        zero_to_null(age_in_years("age", "age_cod")).alias("age_in_yrs"),
        zero_to_null(weight_in_lbs("wt", "wt_cod")).alias("wt_in_lbs"))


def recode_challenge_of(drug: DataFrame) -> DataFrame:
    """De- and rechallenge: 'D' (does not apply) and NULL become 'U' (unknown)."""
    return drug.select("primaryid", "drug_seq",
                       recode("dechal", {"D": "U"}, null_as="U").alias("dechal"),
                       recode("rechal", {"D": "U"}, null_as="U").alias("rechal"))


def recode_challenge(spark: SparkSession, root: str) -> DataFrame:
    """Recodes each drug row's dechallenge and rechallenge answers from themselves."""
    return recode_challenge_of(read_table(spark, root, "ae_drug"))


def latest_case_versions_of(demo: DataFrame) -> DataFrame:
    """Reports at their case's largest non-NULL version, with ``last_case_version``."""
    return rel.latest_version(demo, "caseid", "caseversion", "last_case_version")


def latest_case_versions(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every case; ties at the latest version all stay."""
    return latest_case_versions_of(read_table(spark, root, "ae_demo"))


def cohort_of(demo: DataFrame, drug: DataFrame, reac: DataFrame, outc: DataFrame,
              ther: DataFrame, drugs=COHORT_DRUGS, since: int = 20200101) -> DataFrame:
    """Latest versions x cohort drugs x reactions x outcomes x therapy periods.

    The drug table is filtered first, so the big joins start from the few reports that took
    a cohort drug. The event-date cutoff is applied after the latest version is chosen, so
    an older version dated inside the window never stands in for a newer one outside it.
    All joins are inner equi-joins; AQE splits a skewed report key on the large side.
    """
    latest = latest_case_versions_of(demo)
    d = drug.where(F.col("drugname").isin(list(drugs))).select("primaryid", *DRUG_COLUMNS)
    r = reac.select("primaryid", *REAC_COLUMNS)
    o = outc.select("primaryid", *OUTC_COLUMNS)
    t = ther.select(F.col("primaryid").alias("t_primaryid"), *THER_COLUMNS)
    joined = (latest.where(F.col("event_dt").cast("int") >= since)
              .join(d, "primaryid")
              .join(t, (F.col("primaryid") == F.col("t_primaryid"))
                    & (F.col("drug_seq") == F.col("dsg_drug_seq")))
              .join(r, "primaryid")
              .join(o, "primaryid"))
    return joined.select(*COHORT_COLUMNS)


def cohort_rows(spark: SparkSession, root: str) -> DataFrame:
    """The cohort as a lazy DataFrame (nothing written)."""
    t = {n: read_table(spark, root, n) for n in ("ae_demo", "ae_drug", "ae_reac", "ae_outc", "ae_ther")}
    return cohort_of(t["ae_demo"], t["ae_drug"], t["ae_reac"], t["ae_outc"], t["ae_ther"])


def write_snapshot(df: DataFrame, base: str, as_of: _dt.datetime | None = None) -> str:
    """Overwrites the folder ``base_<yyyyMMddHHmm>`` of the run minute; returns its path."""
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc)
    path = f"{base}_{as_of.strftime('%Y%m%d%H%M')}"
    df.write.mode("overwrite").parquet(path)
    return path


def build_cohort(spark: SparkSession, root: str, out: str | None = None,
                 as_of: _dt.datetime | None = None) -> DataFrame:
    """Builds the cohort, saves it as a minute-stamped Parquet snapshot and one CSV export.

    Returns the snapshot as read back, so later steps start from the written table and
    not from the join lineage.
    """
    out = out or run_folder(spark, "build_cohort")
    path = write_snapshot(cohort_rows(spark, root), os.path.join(out, "cohort"), as_of)
    snap = spark.read.parquet(path)
    files.write_single_csv(snap, os.path.join(out, "cohort_export"), "cohort.csv")
    return snap


def serious_case_join(spark: SparkSession, root: str, drugs=COHORT_DRUGS,
                      after: int = 20200101) -> DataFrame:
    """All report versions for cohort drugs with known age, serious outcome, later events.

    Joins on ``(primaryid, caseid)``; indication rows multiply rows but add no column, so
    only their keys are read.
    """
    key = ["primaryid", "caseid"]
    demo = read_table(spark, root, "ae_demo").where(
        F.col("age").isNotNull() & (F.col("event_dt").cast("int") > after))
    d = read_table(spark, root, "ae_drug").where(F.col("drugname").isin(list(drugs))) \
        .select(*key, *DRUG_COLUMNS)
    r = read_table(spark, root, "ae_reac").select(*key, *REAC_COLUMNS)
    o = read_table(spark, root, "ae_outc").where(F.col("outc_cod").isin(list(SERIOUS_OUTCOMES))) \
        .select(*key, *OUTC_COLUMNS)
    i = read_table(spark, root, "ae_indi").select(*key)
    t = read_table(spark, root, "ae_ther").select(
        F.col("primaryid").alias("t_primaryid"), F.col("caseid").alias("t_caseid"), *THER_COLUMNS)
    joined = (demo.join(d, key)
              .join(t, (F.col("primaryid") == F.col("t_primaryid")) & (F.col("caseid") == F.col("t_caseid"))
                    & (F.col("drug_seq") == F.col("dsg_drug_seq")))
              .join(i, key).join(r, key).join(o, key))
    cols = DEMO_COLUMNS + DRUG_COLUMNS + REAC_COLUMNS + OUTC_COLUMNS + THER_COLUMNS
    return joined.select(*cols)


def count_ids_containing_three(spark: SparkSession, root: str) -> DataFrame:
    """Report rows whose case id in decimal contains the digit 3, and all rows."""
    demo = read_table(spark, root, "ae_demo")
    return demo.agg(F.count_if(F.col("caseid").cast("string").contains("3")).alias("matching"),
                    F.count("*").alias("total"))


def table_shapes(spark: SparkSession, root: str, names=ALL_TABLES) -> DataFrame:
    """Row and column counts, and ``name:type`` lists, of every input table.

    Row counts come from one aggregate per table that reads no columns; the schema comes
    from the Parquet footers.
    """
    parts = []
    for name in names:
        df = read_table(spark, root, name)
        types = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
        parts.append(df.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(len(df.columns)).alias("columns"), F.lit(types).alias("column_types")))
    return rel.union_all(parts)


DEMO_SQL_COLUMNS = ", ".join(DEMO_COLUMNS)

OUTCOME_REPORT_COUNTS_SQL = "SELECT outc_cod, count(*) AS n FROM ae_outc GROUP BY outc_cod"
REPORTS_BY_COUNTRY_SQL = ("SELECT occr_country, count(caseid) AS reports FROM ae_demo "
                          "GROUP BY occr_country")
REACTION_COUNTS_SQL = "SELECT pt, count(*) AS n FROM ae_reac GROUP BY pt"
DRUG_OUTCOME_COUNTS_SQL = """
SELECT d.drugname, d.prod_ai, o.outc_cod, count(*) AS n
FROM ae_drug d JOIN ae_outc o ON d.primaryid = o.primaryid
WHERE o.outc_cod = 'HO' GROUP BY d.drugname, d.prod_ai, o.outc_cod
"""
STEROID_OUTCOME_COUNTS_SQL = """
SELECT d.drugname, o.outc_cod, count(*) AS n
FROM ae_drug d JOIN ae_outc o ON d.primaryid = o.primaryid
WHERE d.drugname IN ('ALBUTEROL.', 'DEXAMETHASONE.', 'PREDNISONE', 'METHYLPREDNISOLONE')
GROUP BY d.drugname, o.outc_cod
"""
AGE_IN_YEARS_SQL = """(CASE age_cod WHEN 'YR' THEN age * 1.0 WHEN 'DEC' THEN age * 10.0
  WHEN 'MON' THEN age * (1.0 / 12) WHEN 'WK' THEN age * (1.0 / 52) WHEN 'DY' THEN age * (1.0 / 365)
  ELSE 0.0 END)"""
WEIGHT_IN_LBS_SQL = "(CASE WHEN wt_cod = 'KG' THEN wt * 2.20462262 ELSE wt END)"
NORMALIZE_AGE_WEIGHT_SQL = f"""
SELECT primaryid, caseid, nullif({AGE_IN_YEARS_SQL}, 0.0) AS age_in_yrs,
       nullif({WEIGHT_IN_LBS_SQL}, 0.0) AS wt_in_lbs FROM ae_demo
"""
RECODE_CHALLENGE_SQL = """
SELECT primaryid, drug_seq,
       CASE WHEN dechal IS NULL OR dechal = 'D' THEN 'U' ELSE dechal END AS dechal,
       CASE WHEN rechal IS NULL OR rechal = 'D' THEN 'U' ELSE rechal END AS rechal
FROM ae_drug
"""
LATEST_CASE_VERSIONS_SQL = f"""
SELECT {DEMO_SQL_COLUMNS}, last_case_version FROM (
  SELECT *, max(caseversion) OVER (PARTITION BY caseid) AS last_case_version FROM ae_demo)
WHERE caseversion = last_case_version
"""
_COHORT_SELECT = ", ".join(
    [f"l.{c}" for c in DEMO_COLUMNS] + ["l.last_case_version"] + [f"d.{c}" for c in DRUG_COLUMNS]
    + [f"r.{c}" for c in REAC_COLUMNS] + ["o.outc_cod"] + [f"t.{c}" for c in THER_COLUMNS])
BUILD_COHORT_SQL = f"""
WITH l AS ({LATEST_CASE_VERSIONS_SQL})
SELECT {_COHORT_SELECT}
FROM l JOIN ae_drug d ON l.primaryid = d.primaryid
JOIN ae_reac r ON l.primaryid = r.primaryid
JOIN ae_outc o ON l.primaryid = o.primaryid
JOIN ae_ther t ON l.primaryid = t.primaryid AND d.drug_seq = t.dsg_drug_seq
WHERE d.drugname IN ('DEXAMETHASONE.', 'PREDNISONE', 'PREDNISONE.', 'METHYLPREDNISOLONE.')
  AND l.event_dt >= 20200101
"""
_SERIOUS_SELECT = ", ".join(
    [f"a.{c}" for c in DEMO_COLUMNS] + [f"d.{c}" for c in DRUG_COLUMNS]
    + [f"r.{c}" for c in REAC_COLUMNS] + ["o.outc_cod"] + [f"t.{c}" for c in THER_COLUMNS])
SERIOUS_CASE_JOIN_SQL = f"""
SELECT {_SERIOUS_SELECT}
FROM ae_demo a
JOIN ae_drug d ON a.primaryid = d.primaryid AND a.caseid = d.caseid
JOIN ae_reac r ON a.primaryid = r.primaryid AND a.caseid = r.caseid
JOIN ae_outc o ON a.primaryid = o.primaryid AND a.caseid = o.caseid
JOIN ae_indi i ON d.primaryid = i.primaryid AND d.caseid = i.caseid
JOIN ae_ther t ON d.primaryid = t.primaryid AND d.caseid = t.caseid AND d.drug_seq = t.dsg_drug_seq
WHERE a.age IS NOT NULL AND a.event_dt > 20200101 AND o.outc_cod IN ('HO', 'DE')
  AND d.drugname IN ('DEXAMETHASONE.', 'PREDNISONE', 'PREDNISONE.', 'METHYLPREDNISOLONE.')
"""
COUNT_IDS_CONTAINING_THREE_SQL = """
SELECT count(*) FILTER (WHERE contains(CAST(caseid AS VARCHAR), '3')) AS matching, count(*) AS total
FROM ae_demo
"""
