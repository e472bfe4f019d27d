"""Patient and member tables with personal fields hidden according to the reader's role.

Ids become keyed hashes (HMAC-SHA-256): equal ids stay equal in all tables masked with one key, so
they can be joined, but without the key nobody can find an id by hashing all possible ones. The key
stands in the query plan, so keep plans and event logs as safe as the key itself.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.plans.clinical import parse_timestamp_ntz
from rxspark.session import run_folder
from rxspark.sources.tables import read_table

KEY_SETTING = "rxspark.masking.key"
#: What happens to personal columns. Columns that are not listed are not personal.
RULES = {"patient_id": "hash", "subscriber_id": "hash", "row_id": "hash", "subject_id": "hash",
         "first_name": "letters", "middle_name": "remove", "last_name": "letters",
         "dob": "year", "dod": "year", "dod_hosp": "year", "dod_ssn": "year"}
#: Personal columns that a role sees as they are.
ROLES = {"analyst": frozenset(), "billing": frozenset({"patient_id", "subscriber_id"}), "privileged": frozenset(RULES)}


def keyed_hash(value: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a text as lower-case hex; null stays null."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, F.encode(value.cast("string"), "UTF-8")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)


def mask_columns(df: DataFrame, key: bytes, role: str = "analyst") -> DataFrame:
    """``df`` as ``role`` may see it: same columns, personal ones hashed, blotted out, cut to the year or null."""
    def masked(c: str) -> Column:
        rule = None if c in ROLES[role] else RULES.get(c)
        if rule == "hash":
            return keyed_hash(F.col(c), key)
        if rule == "letters":  # one mark for any name, since lengths and capitals tell names apart
            return F.when(F.col(c).isNotNull(), F.lit("***"))
        if rule == "year":
            return F.regexp_substr(F.col(c).cast("string"), F.lit(r"\b\d{4}\b"))
        return F.lit(None).cast("string") if rule else F.col(c)

    return df.select(*[masked(c).alias(c) for c in df.columns])


def masking_key(spark: SparkSession) -> bytes:
    """The session's setting ``rxspark.masking.key``; without it each call draws its own key."""
    setting = spark.conf.get(KEY_SETTING, None)
    return setting.encode() if setting else secrets.token_bytes(32)


def research_stays(admissions: DataFrame, patients: DataFrame, secret: bytes) -> DataFrame:
    """Hospital stays with tokens for ids, shifted admission times and ages up to 90.

    Of rows with one ``hadm_id`` the one with the largest ``row_id`` counts. All stays of a patient move by the same
    1 to 365 days, so the time between them stays true. Only tokens and admission times depend on the secret.
    """
    columns = ("subject_id", "admittime", "dischtime", "admission_type", "hospital_expire_flag")
    stays = admissions.groupBy("hadm_id").agg(
        F.max_by(F.struct(*columns), F.col("row_id").try_cast("bigint")).alias("stay")).select("hadm_id", "stay.*")
    people = patients.groupBy("subject_id").agg(F.min(parse_timestamp_ntz("dob")).alias("born"), F.min("gender").alias("gender"))
    rows = stays.join(people, "subject_id", "left").withColumns(
        {"start": parse_timestamp_ntz("admittime"), "end": parse_timestamp_ntz("dischtime")})
    draw = F.substring(keyed_hash(F.concat(F.lit("days:"), "subject_id"), secret), 1, 12)
    days = (F.conv(draw, 16, 10).cast("bigint") % 365 + 1).cast("int")
    early = F.month("start") * 100 + F.dayofmonth("start") < F.month("born") * 100 + F.dayofmonth("born")
    age = F.year("start") - F.year("born") - early.cast("int")
    return rows.select(
        keyed_hash(F.concat(F.lit("stay:"), "hadm_id"), secret).alias("stay_token"),
        keyed_hash(F.concat(F.lit("patient:"), "subject_id"), secret).alias("patient_token"),
        (F.col("start") + F.make_dt_interval(days)).alias("admit_time"),
        ((F.col("end") - F.col("start")).cast("interval second").cast("decimal(18,0)").cast("double") / 3600).alias("stay_hours"),
        F.when(age >= 0, F.least(age, F.lit(90))).alias("age"), "gender", "admission_type",
        (F.col("hospital_expire_flag") == "1").alias("died"))


def release_research_stays(spark: SparkSession, root: str, secret: bytes | None = None, out: str | None = None) -> DataFrame:
    """Writes the hospital stays that may be given to researchers, and returns them. The secret is stored nowhere."""
    path = out or run_folder(spark, "release_research_stays")
    research_stays(read_table(spark, root, "admissions"), read_table(spark, root, "patients"), secret or masking_key(spark)) \
        .write.parquet(path)
    return spark.read.parquet(path)


def mask_personal_fields(spark: SparkSession, root: str, role: str = "analyst") -> DataFrame:
    """Members and patients as ``role`` may see them, one below the other, with ``table_name``.

    Also registers them as ``members_view`` and ``patients_view``. The key is the session's setting
    ``rxspark.masking.key``; without it each call draws its own, and ids agree within that call only.
    """
    key = masking_key(spark)
    members, patients = (mask_columns(read_table(spark, root, t), key, role) for t in ("payer_members", "patients"))
    members.createOrReplaceTempView("members_view")
    patients.createOrReplaceTempView("patients_view")
    return (members.select(F.lit("payer_members").alias("table_name"), "*")
            .unionByName(patients.select(F.lit("patients").alias("table_name"), "*"), allowMissingColumns=True))
