"""Column masks per role and row filtering per principal."""

import pytest

from careworks.functions.masks import ANALYST, AUDITOR, DATA_ENGINEER, DOCTOR, SECURITY_ADMIN, Principal
from careworks.operators.access import apply_masks, entitled_patients, filter_rows

# Made-up personal data for the test.
PATIENTS = [("PAT730001", "Jane", None, "JOHN@X.COM", "(555) 010-1234", "1 Main St", ["flu"], "INS1"),
            ("PAT730002", "Ann", "900-00-0001", "J@X.COM", None, None, None, None),
            ("PAT730003", "Bo", "900-00-0002", "noatsign", "555.010.9876", "2 Side St", [], "INS2"),
            ("PAT730009", "Cy", "900-00-0003", None, "5550100000", "3 Far Rd", ["x"], "INS3")]
SCHEMA = ("patient_id string, first_name string, ssn string, email string, phone string, address string, "
          "medical_history array<string>, insurance_number string")


@pytest.fixture(scope="module")
def patients(spark):
    return spark.createDataFrame(PATIENTS, SCHEMA)


def test_analyst_sees_masks(spark, patients):
    rows = {r.patient_id: r for r in apply_masks(patients, Principal.of("a", ANALYST)).collect()}
    assert rows["PAT730001"].ssn == "***-**-****"
    assert rows["PAT730001"].email == "J***@X.COM"
    assert rows["PAT730002"].email == "***"
    assert rows["PAT730003"].email == "***"
    assert rows["PAT730009"].email is None
    assert rows["PAT730001"].phone == "*******1234"
    assert rows["PAT730002"].phone is None
    assert rows["PAT730003"].phone == "*******9876"
    assert rows["PAT730001"].first_name == "MASKED PATIENT"
    assert rows["PAT730002"].address == "MASKED ADDRESS"
    assert rows["PAT730002"].medical_history == ["MASKED"]
    assert rows["PAT730002"].insurance_number == "********"


@pytest.mark.parametrize("roles, clear", [
    ((SECURITY_ADMIN,), {"first_name", "ssn", "email", "phone", "address", "medical_history", "insurance_number"}),
    ((DOCTOR,), {"first_name", "email", "phone", "address", "medical_history"}),
    ((DATA_ENGINEER,), {"first_name", "email", "phone", "address", "medical_history", "insurance_number"}),
    ((AUDITOR,), set()),
    ((ANALYST, DOCTOR), {"first_name", "email", "phone", "address", "medical_history"}),
])
def test_role_matrix(spark, patients, roles, clear):
    masked = apply_masks(patients, Principal.of("u", *roles)).orderBy("patient_id").collect()
    original = patients.orderBy("patient_id").collect()
    for column in ["first_name", "ssn", "email", "phone", "address", "medical_history", "insurance_number"]:
        same = all(getattr(a, column) == getattr(b, column) for a, b in zip(masked, original))
        assert same == (column in clear), column


def test_unknown_role_is_rejected():
    with pytest.raises(ValueError):
        Principal.of("u", "SUPERUSER")


@pytest.fixture(scope="module")
def access(spark):
    return spark.createDataFrame([("NOVAK_A", "DOC8801", True), ("dr_off", "DOC8801", False),
                                  ("dr_null", "DOC8801", None), ("dr_other", "DOC9", True)],
                                 "user_name string, doctor_id string, access_active boolean")


@pytest.fixture(scope="module")
def visits(spark):
    return spark.createDataFrame([("DOC8801", "PAT730001", "COMPLETED"), ("DOC8801", "PAT730002", "CANCELLED"),
                                  ("DOC8801", "PAT730003", None), ("DOC8801", None, "COMPLETED"),
                                  ("DOC9", "PAT730009", "COMPLETED"), ("DOC8801", "PAT730001", "NO_SHOW")],
                                 "doctor_id string, patient_id string, visit_status string")


def test_entitlements_ignore_login_case(access, visits):
    got = sorted(r.patient_id for r in entitled_patients(access, visits, "novak_a").collect())
    assert got == ["PAT730001", "PAT730002", "PAT730003"]
    assert entitled_patients(access, visits, "dr_off").count() == 0
    assert entitled_patients(access, visits, "dr_null").count() == 0
    assert entitled_patients(access, visits, "nobody").count() == 0


def test_row_filter(spark, patients, access, visits):
    def seen(user, *roles):
        return filter_rows(patients, Principal.of(user, *roles), access, visits).count()
    assert seen("NOVAK_A", DOCTOR) == 3
    assert seen("admin", SECURITY_ADMIN) == 4
    assert seen("NOVAK_A", ANALYST) == 0
    assert seen("dr_off", DOCTOR) == 0
    assert filter_rows(patients, Principal.of("NOVAK_A", DOCTOR), access, visits).columns == patients.columns
