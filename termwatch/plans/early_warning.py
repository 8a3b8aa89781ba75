"""Early-warning jobs: predict upcoming withdrawals and course-level withdrawal risk."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from termwatch.models.boosting import COMPACT_BOOSTING, Boosting
from termwatch.models.encoding import FeatureEncoding
from termwatch.models.splits import Splits
from termwatch.models.training_set import TrainingSet
from termwatch.operators.evaluation import compute_classification_metrics, roc_auc
from termwatch.operators.extracts import Extraction
from termwatch.operators.joins import join_lookup_table
from termwatch.operators.quality import hindsight_absence_gap
from termwatch.operators.seats import OFFERING_FEATURES, SEAT_RATES, build_seat_features
from termwatch.operators.snapshot import build_compact_extracts, build_static_features
from termwatch.operators.withdrawal_timing import known_withdrawals
from termwatch.plans.modelling import write_predictions
from termwatch.plans.reports import write_report
from termwatch.schemas import NUMERIC_FEATURE_COLUMNS, STUDENT_TERM_KEY
from termwatch.settings import Settings
from termwatch.sources.records import StudentRecords
from termwatch.sources.scratch import materialize

# Course-level withdrawals are rare, so more boosting rounds are needed to fit the low base rate.
SEAT_BOOSTING = replace(COMPACT_BOOSTING, tree_count=30, learning_rate=0.3)


def run_upcoming_risk(
    records: StudentRecords,
    output_folder: str,
    settings: Settings,
    boosting: Boosting = COMPACT_BOOSTING,
) -> dict[str, DataFrame]:
    """Predict the withdrawals that have not yet occurred as of ``settings.week``.

    The snapshot has two sources of data leakage: students who had already withdrawn by that week,
    and attendance recorded after it. This job excludes those students, along with undated
    withdrawals, and uses ``known_rate``, which counts only attendance recorded by then and is null
    if there was none.

    Writes ``predictions`` for the current term and ``metrics`` for the current and validation
    terms. Returns both, plus the ``scored`` rows of the two terms.
    """
    static_features = build_static_features(
        build_compact_extracts(records, settings), settings
    )
    extraction = Extraction(records, settings, records["students"])
    # The point-in-time rates cover exactly the students that have an absence rate in the snapshot.
    not_yet_withdrawn = (
        known_withdrawals(extraction)
        .filter("status IN ('none', 'to_come')")
        .join(hindsight_absence_gap(extraction), STUDENT_TERM_KEY)
        .select(*STUDENT_TERM_KEY, "known_rate")
    )
    static_features = materialize(static_features, "standing-features")
    features = materialize(
        join_lookup_table(static_features, not_yet_withdrawn, STUDENT_TERM_KEY),
        "upcoming",
    )

    splits = Splits.of(features, settings)
    numeric_columns = [
        name.replace("absence_rate", "known_rate") for name in NUMERIC_FEATURE_COLUMNS
    ]
    nullable_columns = ["prior_cum_gpa", "known_rate"]
    encoding = FeatureEncoding.fit(
        splits.train, numeric_columns, may_be_missing=nullable_columns
    )
    model = boosting.fit(TrainingSet.prepare(splits.train, encoding))
    scored = model.score(splits.validation.unionByName(splits.test))

    def compute_metrics() -> DataFrame:
        group_columns = ["term_code"]
        auc = roc_auc(scored, group_columns).select(*group_columns, "auc")
        return compute_classification_metrics(scored, group_columns).join(
            auc, group_columns
        )

    predictions = write_predictions(model, splits.test, f"{output_folder}/predictions")
    report = write_report(
        features.sparkSession, output_folder, {"metrics": compute_metrics}
    )
    return report | {"predictions": predictions, "scored": scored}


def run_course_risk(
    records: StudentRecords,
    output_folder: str,
    settings: Settings,
    boosting: Boosting = SEAT_BOOSTING,
) -> DataFrame:
    """Write and return ``course_risks``: the withdrawal probability per current-term enrollment."""
    seats = materialize(
        build_seat_features(Extraction(records, settings)), "seat-features"
    )
    splits = Splits.of(seats, settings)
    feature_columns = [*SEAT_RATES, *OFFERING_FEATURES]
    encoding = FeatureEncoding.fit(
        splits.train, feature_columns, (), [*SEAT_RATES, "credits"]
    )
    model = boosting.fit(TrainingSet.prepare(splits.train, encoding))
    risks = model.with_probability(splits.test).select(
        "student_id", "offer_id", *SEAT_RATES, "target", "probability"
    )
    report = write_report(
        seats.sparkSession, output_folder, {"course_risks": lambda: risks}
    )
    return report["course_risks"]
