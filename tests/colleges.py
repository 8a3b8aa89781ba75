"""Builders for small test datasets of student records. All students, grades and comments are synthetic."""

from __future__ import annotations

import itertools
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termwatch import FALL_2023, Settings
from termwatch.operators.extracts import Extraction
from termwatch.schemas import ADDITIONAL_SOURCE_SCHEMAS, SNAPSHOT_SCHEMA, TABLE_SCHEMAS
from termwatch.sources.records import StudentRecords
from termwatch.sources.scratch import create_small_dataframe

SEASONS = {"C": ("Spring", 1), "K": ("Summer", 6), "Q": ("Fall", 8)}


def table(spark: SparkSession, schema: str | StructType, *rows: tuple) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_dataframe(spark, rows, struct_type)


def make_snapshot_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a snapshot with one row per dictionary, whose values override the defaults."""
    default_values = (
        1,
        12.0,
        1,
        20,
        0,
        0,
        0.0,
        0.0,
        "B22Q",
        0,
        2,
        1,
        3.0,
        0.1,
        "Alder",
        "F",
        "false",
        0,
    )
    default_row = dict(zip(SNAPSHOT_SCHEMA.names, default_values))
    return table(
        spark,
        SNAPSHOT_SCHEMA,
        *(tuple((default_row | override).values()) for override in overrides),
    )


class CollegeBuilder:
    """Builds source tables row by row, adding the related rows needed to pass joins and filters."""

    def __init__(self) -> None:
        self.rows: dict[str, list[tuple]] = {name: [] for name in TABLE_SCHEMAS}
        self._ids = itertools.count(1000)
        self._known: dict[tuple, int] = {}

    def add(self, table_name: str, *values: object) -> None:
        self.rows[table_name].append(values)

    def term(self, code: str | None, **overrides: object) -> int:
        """Get or create a term and return its ID. Name and start date are derived from the code by default."""
        if overrides.keys() < {"name", "start"}:
            season, month = SEASONS[code[3].upper()]
            year = 2000 + int(code[1:3])
            overrides = {
                "name": f"{season} {year}",
                "start": date(year, month, 23),
            } | overrides
        return self._keyed("term_calendar", code, overrides["name"], overrides["start"])

    def student(
        self,
        uid: int,
        student_id: int | None = None,
        born: date | None = date(2000, 7, 1),
    ) -> None:
        """Add a student, with a fall 2023 transfer credit that places them in the cohort."""
        self.add("students", uid, student_id or uid, born)
        self.add("demographics", uid, self.text("Alder"), "F", False)
        self.add("enrollments", uid, self.term("B23Q"), None, "TR")

    def text(self, display_text: str | None) -> int:
        return self._keyed("lookup", display_text)

    def status(self, uid: int, term: int, load: str | None = "Full Time") -> int:
        return self._keyed("student_status", uid, term, self.text(load))

    def offering(
        self,
        term: int,
        course: str = "MATH 1301",
        section: str | None = "A01",
        start: date | None = date(2017, 8, 23),
        end: date | None = date(2023, 12, 15),
    ) -> int:
        return self._keyed("offerings", term, *course.split(), section, 3.0, start, end)

    def enrol(
        self, uid: int, term: int, grade: str | None = "A", **offering_kwargs: object
    ) -> None:
        self.status(uid, term)
        self.add(
            "enrollments", uid, term, self.offering(term, **offering_kwargs), grade
        )

    def declare(self, uid: int, term: int, major: str | None) -> None:
        self.add(
            "student_programs", self.status(uid, term), self._keyed("majors", major)
        )

    def records(self, spark: SparkSession) -> StudentRecords:
        return StudentRecords(
            lambda name: create_small_dataframe(
                spark, self.rows[name], TABLE_SCHEMAS[name]
            )
        )

    def extraction(
        self, spark: SparkSession, settings: Settings = FALL_2023
    ) -> Extraction:
        return Extraction(self.records(spark), settings)

    def write(self, folder: Path) -> str:
        for table_name, rows in self.rows.items():
            write_rows(folder / f"{table_name}.parquet", table_name, rows)
        return str(folder)

    def _keyed(self, table_name: str, *values: object) -> int:
        if (table_name, *values) not in self._known:
            self._known[(table_name, *values)] = next(self._ids)
            self.add(table_name, self._known[(table_name, *values)], *values)
        return self._known[(table_name, *values)]


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows of the named source table as one Parquet file."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


# Synthetic, deliberately malformed text values.
EDGE_CASE_TERMS = [
    (None, "Bridge 2020"),
    ("", "Blank 2021"),
    ("B22Q", "Fall Flx 2022"),
    ("B22Q", "Second Fall 2022"),
    ("B22C ", "Padded 2022"),
    ("B2C ", "Short 2022"),
    ("b21q", "Lower Case 2021"),
    ("B21c", "Mixed Case 2021"),
    ("B22Q\n", "Line Break 2022"),
    ("B2xQ", "No Digits 2022"),
    ("C21Q", "Qtr 1 2021"),
    ("B21S", "Fall 8WK 2021"),
    ("B21M", "SUMMER II 2021"),
    ("B21N", " Summer 2021"),
    ("B19Q", "Fall -019"),
    ("B19C", "Spring ２０１９"),
    ("B18Q", None),
    ("B23C", "Spring 2023 "),
]
EDGE_CASE_COMMENTS = [
    None,
    "",
    " ",
    "N/A",
    "NULL",
    "Present",
    "Absent",
    "ABS",
    "both labs",
    "ab s",
    "✓",
]
EDGE_CASE_COMMENTS += [
    '"late", abs\\',
    "one\r\ntwo\rthree\n",
    "\ttab ",
    "nul\0,",
    "comment",
    "é" * 5000,
]
EDGE_CASE_GRADES = [
    None,
    "",
    "A",
    "A",
    "B",
    "F",
    "W",
    "W",
    "w",
    "W ",
    " W",
    "WF",
    "W\t",
]
EDGE_CASE_MAJORS = [
    None,
    "",
    "  ",
    "Art",
    "Art",
    "art",
    "Art ",
    "Bio",
    'Émail, "Verre"',
    "N/A",
    "\t",
]


def make_dirty_college(seed: int, num_students: int = 60) -> CollegeBuilder:
    """Generate random records where most rows have a data quality issue and a third duplicate one row."""
    rng = random.Random(seed)
    choice, college = rng.choice, CollegeBuilder()

    def random_range(*weights: int) -> range:
        return range(rng.choices(range(len(weights)), weights)[0])

    codes = [
        "B12Q",
        "B16Q",
        "B20Q",
        "B21C",
        "B21K",
        "B21Q",
        "B22C",
        "B22Q",
        "B23C",
        "B23Q",
        "B24C",
    ]
    terms = [college.term(code) for code in codes]
    start_dates = [date(2021, 3, 1), date(2022, 8, 1), date(2022, 8, 1), None]
    edge_case_terms = [
        college.term(code, name=name, start=choice(start_dates))
        for code, name in EDGE_CASE_TERMS
    ]
    college.add("term_calendar", 0, "B20C", "Spring 2020", date(2020, 1, 1))
    edge_case_terms += [0, -1]
    group_ids = list(
        map(college.text, ["Alder", "alder", "Érable", "N/A", "unknown", "", None])
    )
    load_ids = [
        college.text(name) for name in ("Full Time", "not FULL", "Part Time", None)
    ]
    for major_id, name in enumerate(EDGE_CASE_MAJORS):
        college.add("majors", major_id, name)

    offerings_by_term: dict[int, list[tuple[int, date]]] = {}
    term_starts = {row[0]: row[3] for row in college.rows["term_calendar"]}
    for term, section_index in itertools.product(terms + edge_case_terms, range(6)):
        offer_id = (term * 10 + section_index) * choice([1, 1, 10**14])
        start = (term_starts.get(term) or date(2022, 3, 5)) + timedelta(
            choice([0, 1, 2, 3, 5, 70])
        )
        offerings_by_term.setdefault(term, []).append((offer_id, start))
        college.add(
            "offerings",
            offer_id,
            choice([term] * 5 + terms[:1]),
            choice(
                ["MATH", "MATH", "MATH", "ENGL", " read ", "math", "MATH0", "", None]
            ),
            choice(["0120", "0120", "120", "1E03", " 0120", "", None]),
            choice(["A01", "A01NT", "B01NT", "b01nt", "😀", "", None]),
            choice([0.0, 0.5, 3.0, 4.0, None]),
            choice([start] * 12 + [None]),
            choice([start + timedelta(days) for days in (-1, 22, *[110] * 9)] + [None]),
        )

    for uid in range(num_students):
        birth_date = choice(
            [date(2000, 7, 1)] * 4 + [date(1900, 1, 1), date(2008, 12, 31), None]
        )
        if uid % 20 != 19:
            college.add("students", uid, 2**40 + choice([uid] * 5 + [0]), birth_date)
        for _ in random_range(1, 8, 3):
            gender = choice(["F", "F", "M", "m", "M ", "a.`b`", "", None])
            college.add(
                "demographics",
                uid,
                choice(group_ids + [-1]),
                gender,
                choice([True, False, None]),
            )
        for term in rng.sample(terms, 9) + rng.sample(edge_case_terms, 3):
            for _ in random_range(1, 8, 2):
                status_id = len(college.rows["student_status"])
                college.add(
                    "student_status",
                    status_id,
                    uid,
                    term,
                    choice(load_ids * 4 + [-1, None]),
                )
                for _ in random_range(1, 6, 3, 1):
                    major_id = choice([*range(len(EDGE_CASE_MAJORS)), -1, None])
                    college.add("student_programs", status_id, major_id)
            for _ in random_range(1, 8, 2, 1):
                gpa = choice([None, 0.0, 2.5, 9.99, -1.0, 4 * rng.random()])
                college.add("gpa", uid, term, gpa)
            for _ in random_range(0, 2, 3, 3):
                offer_id, start = choice(offerings_by_term[term])
                for _ in random_range(0, 5, 1):
                    enrolled_offer_id = choice([offer_id] * 20 + [None, -5])
                    college.add(
                        "enrollments",
                        uid,
                        term,
                        enrolled_offer_id,
                        choice(EDGE_CASE_GRADES),
                    )
                for _ in range(choice([0, 6, 14])):
                    days = choice([*range(-1, 30), *range(18, 25), 60, 63, 110, 111])
                    attendance_date = start + timedelta(days)
                    delay = timedelta(choice([0, 0, 1, 40, -1]))
                    recorded_at = datetime.combine(attendance_date, time(2, 30)) + delay
                    entry = (
                        choice([attendance_date] * 20 + [None]),
                        choice(EDGE_CASE_COMMENTS),
                        choice([recorded_at] * 6 + [None]),
                    )
                    for _ in random_range(0, 8, 1, 1):
                        college.add(
                            "attendance",
                            uid,
                            term,
                            choice([offer_id] * 40 + [-5]),
                            *entry,
                        )
    for name in (
        "demographics",
        "student_programs",
        "enrollments",
        "gpa",
        "attendance",
    ):
        college.rows[name] += [choice(college.rows[name])] * (
            len(college.rows[name]) // 2
        )
    for rows in college.rows.values():
        rng.shuffle(rows)

    def random_term_date(term: int, *offsets: int) -> date | None:
        start = term_starts.get(term) or date(2022, 3, 5)
        return choice([start + timedelta(days) for days in offsets] + [None])

    for uid, term, offer_id, grade in dict.fromkeys(college.rows["enrollments"]):
        for _ in random_range(1, 6, 3):
            posted_on = random_term_date(term, -365, 6, 7, 20, 27, 28, 29, 50, 111, 112)
            college.add(
                "grade_postings",
                uid,
                term,
                offer_id,
                choice([grade, grade, "W"]),
                posted_on,
            )
    for uid in range(num_students + 30):
        if uid >= num_students:
            college.add("students", uid, 2**41 + uid // 2, None)
            college.add(
                "enrollments",
                uid,
                choice(terms[2:6] + edge_case_terms),
                None,
                choice(EDGE_CASE_GRADES),
            )
        for _ in random_range(1, 4, 3, 3):
            admission_values = choice([True, False, None]), choice(
                [None, 0.0, 3.1, 4.4, 88.0]
            )
            college.add(
                "admissions",
                uid,
                random_term_date(choice(terms[2:5]), -30, 0, 1),
                *admission_values,
            )
        for _ in random_range(3, 3, 2):
            awarded_on = random_term_date(choice(terms[2:6]), -1, 0, 729, 730, 1000)
            college.add("degrees", uid, choice([3, -1, None]), awarded_on)
    for name in ADDITIONAL_SOURCE_SCHEMAS:
        college.rows[name] += [choice(college.rows[name])] * (
            len(college.rows[name]) // 2
        )
    return college
