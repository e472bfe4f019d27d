"""Masked tables: keyed hashes against Python's own, and what each role may see."""

from __future__ import annotations

import datetime
import hashlib
import hmac
import re

import pytest

from oracle import assert_same, duck
from rxspark.plans import masking
from rxspark.sources.tables import read_table


@pytest.mark.parametrize("key", [b"k", b"a key made up for this test " * 4])
def test_keyed_hash_is_a_standard_one(spark, key):
    values = ["17", "", "Zoë", None]
    got = spark.createDataFrame([(v,) for v in values], "v string").select("v", masking.keyed_hash(masking.F.col("v"), key).alias("h"))
    assert {r.v: r.h for r in got.collect()} == {
        v: None if v is None else hmac.new(key, v.encode(), hashlib.sha256).hexdigest() for v in values}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_analysts_can_join_but_not_recover_ids(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = masking.mask_personal_fields(spark, root)
    rows = got.collect()
    members, patients = read_table(spark, root, "payer_members").collect(), read_table(spark, root, "patients").collect()
    assert len(rows) == len(members) + len(patients)
    masked = [r for r in rows if r.table_name == "payer_members"]
    assert len({r.patient_id for r in masked}) == len({m.patient_id for m in members})
    plain = {x for m in members for x in (m.patient_id, m.subscriber_id, m.first_name, m.last_name, m.dob) if x}
    hashed = {hashlib.sha256(x.encode()).hexdigest() for x in plain}
    assert not (plain | hashed) & {x for r in masked for x in (r.patient_id, r.subscriber_id, r.first_name, r.last_name, r.dob)}
    years = sorted(re.search(r"\b\d{4}\b", m.dob)[0] for m in members if m.dob and re.search(r"\b\d{4}\b", m.dob))
    assert sorted(r.dob for r in masked if r.dob) == years
    assert spark.table("patients_view").count() == len(patients)


def test_roles(spark, small):
    members = read_table(spark, small, "payer_members")
    assert masking.mask_columns(members, b"k", "privileged").exceptAll(members).count() == 0
    billing = masking.mask_columns(members, b"k", "billing")
    assert billing.select("patient_id").exceptAll(members.select("patient_id")).count() == 0
    assert {r.last_name for r in billing.collect()} <= {"***", None}


RELEASED_SQL = """
WITH s AS (SELECT * FROM admissions QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY row_id::BIGINT DESC) = 1),
     p AS (SELECT subject_id, min(try_strptime(dob, '%Y-%m-%d %H:%M:%S')) AS born, min(gender) AS gender FROM patients GROUP BY 1),
     t AS (SELECT *, try_strptime(admittime, '%Y-%m-%d %H:%M:%S') AS a, try_strptime(dischtime, '%Y-%m-%d %H:%M:%S') AS d
           FROM s LEFT JOIN p USING (subject_id))
SELECT date_diff('second', a, d) / 3600 AS stay_hours,
       CASE WHEN date_sub('year', born, a) >= 0 AND a >= born THEN least(date_sub('year', born, a), 90) END AS age,
       gender, admission_type, hospital_expire_flag = '1' AS died FROM t
"""


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_released_stays_keep_their_facts_but_not_their_patients(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    key = b"a secret made up for this test"
    stays = masking.release_research_stays(spark, root, key, str(tmp_path / "one"))
    other = masking.release_research_stays(spark, root, b"another one", str(tmp_path / "two"))
    facts = ["stay_hours", "age", "gender", "admission_type", "died"]
    for released in (stays, other):
        assert_same(released.select(*facts), duck(root), RELEASED_SQL)
    rows = {r.stay_token: r for r in stays.collect()}
    assert not set(rows) & {r.stay_token for r in other.collect()}

    latest = {}
    for a in read_table(spark, root, "admissions").collect():
        if a.hadm_id not in latest or int(a.row_id) > int(latest[a.hadm_id].row_id):
            latest[a.hadm_id] = a
    assert len(rows) == len(latest)
    moved: dict[str, set] = {}
    for a in latest.values():
        r = rows[hmac.new(key, f"stay:{a.hadm_id}".encode(), hashlib.sha256).hexdigest()]
        assert r.patient_token == hmac.new(key, f"patient:{a.subject_id}".encode(), hashlib.sha256).hexdigest()
        if r.admit_time:
            moved.setdefault(a.subject_id, set()).add(r.admit_time - datetime.datetime.fromisoformat(a.admittime))
    assert all(len(shifts) == 1 for shifts in moved.values())
    days = {shift / datetime.timedelta(days=1) for shifts in moved.values() for shift in shifts}
    assert days <= set(range(1, 366)) and len(days) > 1
