"""Explicit schemas for all tables read from storage, and the snapshot's column groups.

Schema inference is never used because it would parse the course ID ``0120`` as the number 120.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    "term_calendar": build_schema(
        term_id=LONG, term_code=TEXT, term_name=TEXT, term_start_date=DATE
    ),
    "lookup": build_schema(lookup_id=LONG, display_text=TEXT),
    "majors": build_schema(major_id=LONG, major_name=TEXT),
    "students": build_schema(student_uid=LONG, student_id=LONG, birth_date=DATE),
    "demographics": build_schema(
        student_uid=LONG, ethnicity_id=LONG, gender=TEXT, is_hispanic=BOOLEAN
    ),
    "student_status": build_schema(
        status_id=LONG, student_uid=LONG, term_id=LONG, load_id=LONG
    ),
    "student_programs": build_schema(status_id=LONG, major_id=LONG),
    "offerings": build_schema(
        offer_id=LONG,
        term_id=LONG,
        department=TEXT,
        course_id=TEXT,
        section=TEXT,
        credits=DOUBLE,
        start_date=DATE,
        end_date=DATE,
    ),
    "enrollments": build_schema(
        student_uid=LONG, term_id=LONG, offer_id=LONG, grade=TEXT
    ),
    "gpa": build_schema(student_uid=LONG, term_id=LONG, cum_gpa=DOUBLE),
    "attendance": build_schema(
        student_uid=LONG,
        term_id=LONG,
        offer_id=LONG,
        attendance_date=DATE,
        comment=TEXT,
        recorded_at=TIMESTAMP_NTZ,
    ),
}

# Tables needed only by some reports. The snapshot and the source profiles do not use them.
ADDITIONAL_SOURCE_SCHEMAS = {
    "admissions": build_schema(
        student_uid=LONG,
        applied_on=DATE,
        is_first_generation=BOOLEAN,
        high_school_gpa=DOUBLE,
    ),
    "degrees": build_schema(student_uid=LONG, major_id=LONG, awarded_on=DATE),
    "grade_postings": build_schema(
        student_uid=LONG, term_id=LONG, offer_id=LONG, grade=TEXT, posted_on=DATE
    ),
}
TABLE_SCHEMAS = SOURCE_SCHEMAS | ADDITIONAL_SOURCE_SCHEMAS

EXTRACT_SCHEMAS = {
    "withdrawal_labels": build_schema(student_id=LONG, term_code=TEXT, target=INT),
    "student_cohort": build_schema(
        student_id=LONG, ethnicity=TEXT, gender=TEXT, is_hispanic=BOOLEAN
    ),
    "cumulative_absence": build_schema(
        student_id=LONG, term_code=TEXT, week_number=INT, absence_rate=DOUBLE
    ),
    "major_history": build_schema(
        student_id=LONG, term_code=TEXT, major=TEXT, last_major=TEXT
    ),
    "course_history": build_schema(
        term_name=TEXT,
        term_code=TEXT,
        student_id=LONG,
        department=TEXT,
        course_id=TEXT,
        section=TEXT,
        credits=DOUBLE,
        grade=TEXT,
        age=INT,
        is_full_time=INT,
    ),
    "prior_gpa": build_schema(student_id=LONG, term_code=TEXT, prior_cum_gpa=DOUBLE),
}

SNAPSHOT_SCHEMA = build_schema(
    student_id=LONG,
    credits_attempted=DOUBLE,
    is_full_time=INT,
    age=INT,
    dev_courses=LONG,
    online_courses=LONG,
    repeat_rate=DOUBLE,
    prior_drop_rate=DOUBLE,
    term_code=TEXT,
    major_changed=INT,
    major_records=LONG,
    distinct_majors=LONG,
    prior_cum_gpa=DOUBLE,
    absence_rate=DOUBLE,
    ethnicity=TEXT,
    gender=TEXT,
    is_hispanic=TEXT,
    target=INT,
)

STUDENT_TERM_KEY = ["student_id", "term_code"]
DEMOGRAPHIC_COLUMNS = ["ethnicity", "gender", "is_hispanic"]
FEATURE_COLUMNS = [
    name for name in SNAPSHOT_SCHEMA.names if name not in (*STUDENT_TERM_KEY, "target")
]
NUMERIC_FEATURE_COLUMNS = [
    name for name in FEATURE_COLUMNS if name not in DEMOGRAPHIC_COLUMNS
]
