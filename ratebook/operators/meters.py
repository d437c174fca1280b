"""Register meters and load their readings and adjustments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.functions.dates import start_of_day
from ratebook.functions.text import map_code_to_name
from ratebook.operators.bloom import bloom_prefilter
from ratebook.operators.keyed import (
    ValidationResult,
    anti_join,
    any_null,
    validate_rows,
    union_all,
    with_group_aggregates,
    filter_to_batch_date_range,
)
from ratebook.operators.numbering import with_new_ids
from ratebook.operators.properties import with_parcel, with_property_id
from ratebook.operators.timeline import Timeline, running_last
from ratebook.sources.ids import TakenIds

METER_KEY = ("property_id", "meter_serial")


def find_new_meters(
    staged: DataFrame, properties: DataFrame, meters: DataFrame
) -> ValidationResult:
    """Find staged meters that are not yet registered to their property, whether as active or inactive.

    Meters are deduplicated, keeping the minimum `row_id` and `op_date`. The serial may be null.
    """
    accepted, rejected = validate_rows(
        with_property_id(staged, properties),
        missing_value=F.isnull("parcel"),
        unknown_parcel=F.isnull("property_id"),
    )
    deduplicated = accepted.groupBy(*METER_KEY).agg(
        F.min("row_id").alias("row_id"), F.min("op_date").alias("op_date")
    )
    return ValidationResult(
        anti_join(deduplicated, meters, METER_KEY).withColumn("active", F.lit(True)),
        rejected,
    )


def expand_movements_to_meters(
    staged: DataFrame, properties: DataFrame, meters: DataFrame
) -> ValidationResult:
    """Fan out each movement staged by parcel to every meter of that property, including inactive ones."""
    serials = meters.filter("meter_serial IS NOT NULL").select(*METER_KEY).distinct()
    return validate_rows(
        with_property_id(staged.drop("meter_serial"), properties).join(
            serials, "property_id", "left"
        ),
        missing_value=any_null("parcel", "op_date", "type_code", "m3"),
        bad_code=~F.col("type_code").isin(*codes.MOVEMENT_LABELS),
        unknown_parcel=F.isnull("property_id"),
        no_meter=F.isnull("meter_serial"),
    )


def resolve_serials(
    staged: DataFrame,
    staged_meters: DataFrame,
    properties: DataFrame,
    meters: DataFrame,
) -> DataFrame:
    """Add to each movement staged by serial the `parcel` that the serial was assigned to as of that date.

    Uses the feed's latest assignment of the serial (`resolved_by` 'feed'), falling back to the stored
    property with the lowest id that lists it ('stored'), and otherwise to null ('unknown').
    """
    stored_assignments = with_parcel(
        meters.filter("meter_serial IS NOT NULL"), properties
    ).select(
        "meter_serial",
        F.col("listed_on").alias("op_date"),
        F.lit(0).alias("precedence"),
        (-F.col("property_id")).alias("seniority"),
        F.struct("parcel", F.lit("stored").alias("resolved_by")).alias("home"),
    )
    feed_assignments = staged_meters.select(
        "meter_serial",
        "op_date",
        F.lit(1).alias("precedence"),
        "row_id",
        F.struct("parcel", F.lit("feed").alias("resolved_by")).alias("home"),
    )
    events = union_all(
        [
            staged.withColumn("precedence", F.lit(2)),
            stored_assignments,
            feed_assignments,
        ]
    )
    all_serials = union_all(
        df.select("meter_serial") for df in (staged, staged_meters, meters)
    )
    return (
        Timeline(
            events,
            ["meter_serial"],
            ["op_date", "precedence", "seniority", "row_id"],
            sized_like=all_serials,
        )
        .add(found=running_last(F.col("home")))
        .rows()
        .filter("home IS NULL")
        .select(
            *staged.columns,
            "found.parcel",
            F.coalesce("found.resolved_by", F.lit("unknown")).alias("resolved_by")
        )
    )


def deduplicate_deliveries(staged: DataFrame, sized_like: DataFrame) -> DataFrame:
    """Keep only the movements from the feed's first day element for each serial and date.

    This matches loading the elements sequentially: later elements are skipped as duplicates of the
    first, but movements within the first are not deduplicated against each other.
    """
    element_id = F.struct("row_id.file_id", "row_id.day_no")
    annotated = with_group_aggregates(
        staged, ["meter_serial", "op_date"], sized_like, first_element=F.min(element_id)
    )
    return annotated.filter(element_id == F.col("first_element")).drop("first_element")


def new_movements(
    candidates: DataFrame, movements: DataFrame, staged: DataFrame, taken_ids: TakenIds
) -> DataFrame:
    """Return the candidates, derived from `staged`, whose meter has no stored movement at the start of their day.

    The duplicate check ignores the movement type, and candidates are not deduplicated against each other.
    Ids are assigned in date order.
    """
    stored = filter_to_batch_date_range(movements, "moved_at", staged, F.col("op_date"))
    bloom_key = ["moved_at", *{"meter_serial"}.intersection(staged.columns)]
    possible_matches = bloom_prefilter(
        stored, staged.withColumn("moved_at", start_of_day("op_date")), bloom_key
    )
    timestamped = candidates.select(
        "row_id",
        *METER_KEY,
        start_of_day("op_date").alias("moved_at"),
        "type_code",
        "m3"
    )
    to_insert = anti_join(timestamped, possible_matches, [*METER_KEY, "moved_at"])
    return (
        with_new_ids(
            to_insert, "movement_id", taken_ids, ["moved_at", "row_id", "meter_serial"]
        )
        .withColumn("type_label", map_code_to_name("type_code", codes.MOVEMENT_LABELS))
        .select(
            "row_id",
            "meter_serial",
            "movement_id",
            "property_id",
            "moved_at",
            "type_code",
            "type_label",
            "m3",
        )
    )
