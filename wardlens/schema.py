"""Column names and schemas of admission records."""

from pyspark.sql import types as T

# The 17 source columns of an admission record, in source order.
RAW_COLUMNS = [
    "name", "age", "gender", "blood_type", "medical_condition",
    "date_of_admission", "doctor", "hospital", "insurance_provider",
    "billing_amount", "room_number", "admission_type", "discharge_date",
    "test_results", "readmission", "survived", "treatment",
]

# CSV headers of the source files, in the same order as RAW_COLUMNS.
SOURCE_HEADERS = [
    "Name", "Age", "Gender", "Blood Type", "Medical Condition",
    "Date of Admission", "Doctor", "Hospital", "Insurance Provider",
    "Billing Amount", "Room Number", "Admission Type", "Discharge Date",
    "Test Results", "Readmission", "Survived", "Treatment",
]

INT_COLUMNS = {"age", "room_number"}
DOUBLE_COLUMNS = {"billing_amount"}
DATE_COLUMNS = ["date_of_admission", "discharge_date"]


def _raw_type(c):
    if c in INT_COLUMNS:
        return T.IntegerType()
    if c in DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


RAW_SCHEMA = T.StructType([T.StructField(c, _raw_type(c), True) for c in RAW_COLUMNS])

# A visit: every column except the four that may differ between copies of it.
SURVIVOR_ORDER = ["age", "readmission", "survived", "treatment"]
VISIT_KEY = [c for c in RAW_COLUMNS if c not in SURVIVOR_ORDER]

CLEAN_COLUMNS = RAW_COLUMNS + ["length_of_stay"]

# Numeric measures the reports profile.
MEASURES = ["age", "length_of_stay", "billing_amount"]
HISTOGRAM_MEASURES = ["age", "billing_amount", "length_of_stay"]
NUMERIC_COLUMNS = ["age", "billing_amount", "room_number", "length_of_stay"]

# A patient: the identifying triple used by episode and patient counts.
PATIENT_KEY = ["name", "gender", "blood_type"]

# Dashboard filters.
HOSPITAL_TREATMENT_FACETS = ["hospital", "treatment"]
OUTCOME_FACETS = ["medical_condition", "readmission", "survived"]
FACETS = ["hospital", "treatment", "medical_condition", "readmission", "survived"]

FEED_META_COLUMNS = ["message_id", "arrival_ts", "source_system", "visit_ref", "event_type"]
FEED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("arrival_ts", T.TimestampType(), True),
        T.StructField("source_system", T.StringType(), True),
        T.StructField("visit_ref", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
    ]
    + list(RAW_SCHEMA.fields)
)
FEED_COLUMNS = FEED_META_COLUMNS + RAW_COLUMNS
VISIT_ID = ["source_system", "visit_ref"]
