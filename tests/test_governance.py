from pyspark.sql import functions as F

from helpers import d, rows
from wharf.plans import governance as G

PATIENTS = ("patient_id bigint, patient_name string, dob date, diagnosis string, adr_line_1 string, adr_line_2 string, "
            "city string, zip bigint, state string, pos bigint, service_start_date date, service_end_date date, "
            "provider_name string")


def patients(spark):
    # made-up patient records
    return spark.createDataFrame([
        (1, "Ann Lee", d("1980-01-01"), "F20.9", "12 Main", "Apt 1", "X", 84101, "UT", 11, d("2023-01-10"), d("2023-01-20"), "P"),
        (2, "Bo Ray", None, "E11.9", "3 Oak", None, "Y", 901, "CA", 81, d("2023-02-10"), d("2023-02-01"), "P"),
        (3, "Cy Dee", d("1970-05-05"), "F32.9", "4 Elm", None, "Z", 75001, "TX", 22, d("2023-03-10"), d("2023-03-01"), "P"),
        (4, "Di Fox", d("1990-09-09"), None, "5 Ash", None, "W", 6001, None, 22, d("2023-04-10"), None, "P"),
        (5, "Ed Gil", d("1960-06-06"), "O80", "6 Fir", "Unit 3", "V", 10001, "CA", None, d("2023-05-10"), d("2023-05-01"), "P"),
        (6, "Fa Hu", d("1985-08-08"), "B20", "7 Yew", None, "U", 30301, "CT", 21, d("2023-06-10"), d("2023-06-20"), "P"),
    ], PATIENTS)


def test_role_mask(spark):
    p = patients(spark)
    masked = rows(G.role_mask(p, "ANALYST"), "patient_id", "patient_name", "adr_line_1", "adr_line_2")
    assert masked[0] == (1, "##-###-##", "12", "##-###-##") and masked[1] == (2, "##-###-##", "3 ", None)
    assert rows(G.role_mask(p, "ACCOUNTADMIN")) == rows(p)


def test_code_list_mask(spark):
    out = rows(G.diagnosis_mask(patients(spark), "ANALYST"), "patient_id", "diagnosis", "state", "zip")
    assert out == [(1, None, None, 84101), (2, "E11.9", "CA", None), (3, "F32", "TX", 75001),
                   (4, None, None, 6001), (5, "00", "CA", 10001), (6, None, None, 30301)]
    assert rows(G.diagnosis_mask(patients(spark), "CLAIMS")) == rows(patients(spark))


def test_conditional_mask_passes_unlisted(spark):
    out = rows(G.conditional_mask(patients(spark), "ANALYST"), "patient_id", "patient_name", "zip")
    assert out == [(1, "An", None), (2, "Bo Ray", 901), (3, "Cy", 75001), (4, "Di Fox", 6001),
                   (5, "Ed Gil", 10001), (6, "Fa Hu", None)]


def test_date_shift_keeps_intervals(spark):
    p = patients(spark)
    out = {r["patient_id"]: r for r in G.date_shift(p, "ANALYST", "s1").collect()}
    src = {r["patient_id"]: r for r in p.collect()}
    for pid, r in out.items():
        s = src[pid]
        if r["is_shifted"]:
            k = (r["service_start_date"] - s["service_start_date"]).days
            assert 5 <= k <= 14
            if s["dob"]:
                assert (r["dob"] - s["dob"]).days == k
        else:
            assert r["dob"] == s["dob"] and r["service_start_date"] == s["service_start_date"]
    assert {p for p, r in out.items() if r["is_shifted"]} == {1, 3, 6}
    again = {r["patient_id"]: r["dob"] for r in G.date_shift(p, "ANALYST", "s1").collect()}
    assert again == {p: r["dob"] for p, r in out.items()}


def test_row_policy_and_scoped_dml(spark):
    p = patients(spark)
    pol = G.regional_policy()
    assert rows(pol.apply(p, "REGIONAL_ANALYST"), "patient_id") == [(3,)]
    assert pol.apply(p, "ADMIN").count() == 6 and pol.apply(p, "OTHER").count() == 0
    reversed_dates = F.col("service_end_date") < F.col("service_start_date")
    remaining, hit = G.scoped_delete(p, pol, "REGIONAL_ANALYST", reversed_dates)
    assert rows(remaining, "patient_id") == [(1,), (2,), (4,), (5,), (6,)]
    upd = G.scoped_update(p, pol, "REGIONAL_ANALYST", reversed_dates,
                          {"service_start_date": F.col("service_end_date"), "service_end_date": F.col("service_start_date")},
                          flag="changed")
    got = rows(upd, "patient_id", "service_start_date", "service_end_date", "changed")
    assert got[2] == (3, d("2023-03-01"), d("2023-03-10"), True)
    assert [r[3] for r in got] == [False, False, True, False, False, False]


def test_entitlements(spark):
    out = rows(G.entitlement_filter(patients(spark), "ETL_DEV"), "patient_id", "code_class")
    assert out == [(2, "green"), (5, "orange"), (6, "orange")]
    assert rows(G.entitlement_filter(patients(spark), "CLAIMS"), "patient_id") == [(2,)]


def test_tag_masks_and_report(spark):
    df = patients(spark).select("patient_id", "patient_name", "dob", "diagnosis", "adr_line_1", "city")
    masked, report = G.tag_masking(df, "ANALYST")
    assert rows(masked)[0] == (1, "##-###-##", None, "F20", "##-###-##", "X")
    rep = {r[0]: (r[2], r[3]) for r in report}
    assert rep["dob"] == ("pii", "pii_date") and rep["city"] == ("internal", "none") and rep["diagnosis"] == ("phi", "phi_text")
