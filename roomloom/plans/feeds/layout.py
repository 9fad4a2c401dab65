"""Schemas, keys and field mappings for the room feeds and the room document.

``maxmumoccupancy`` and ``arealnSquareMeters`` match typos in the upstream and downstream systems.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from roomloom.functions.casts import to_boolean, to_float, to_float_or_zero, to_int
from roomloom.functions.periods import end_or_open, start_or_open
from roomloom.operators.cleanse import CleansingRules, Override
from roomloom.operators.conform import Field
from roomloom.sources.tables import FEED_COLUMNS, read_table, read_table_at

ROOM_KEY = ["propertycode", "functionroomid"]
RUN_PROPERTY_KEY = ["run_id", "propertycode"]
RUN_ROOM_KEY = ["run_id", *ROOM_KEY]
RUN_ROOM_ID_KEY = ["run_id", "functionroomid"]
ROOM_ATTRIBUTES = [name for name in FEED_COLUMNS["rooms"] if name not in ROOM_KEY]

# One property has two rooms whose ids differ only by a leading space and would collide if trimmed.
CLEANSING_RULES = CleansingRules(
    identifiers=("functionroomid", "abbreviation"),
    scope_column="propertycode",
    overrides=(
        Override("CHAMP", "functionroomid", " SS8", "XSS8"),
        Override("CHAMP", "abbreviation", " SS8", "XSS8"),
    ),
)
# Documents treat base ids as plain text. To serve as join keys they must be cleansed like room ids.
LINK_CLEANSING_RULES = CLEANSING_RULES.treating(
    "basefunctionroomid", like="functionroomid"
)

IMPERIAL_FIELDS = (
    Field("areainsquarefeet", "areaInSquareFeet", to_float_or_zero),
    Field("lengthinfeet", "lengthInFeet", to_float_or_zero),
    Field("widthinfeet", "widthInFeet", to_float_or_zero),
)
METRIC_FIELDS = (
    Field("areainsquaremeters", "arealnSquareMeters", to_float),
    Field("lengthinmeters", "lengthInMeters", to_float),
    Field("widthinmeters", "widthInMeters", to_float),
)
MEASURE_FIELDS = IMPERIAL_FIELDS + METRIC_FIELDS
OCCUPANCY_FIELDS = (
    Field("minimumoccupancy", "minimumOccupancy", to_int),
    Field("maxmumoccupancy", "maximumOccupancy", to_int),
    Field("optimaloccupancy", "optimalOccupancy", to_int),
)
FLAG_FIELDS = (
    Field("combinationfunctionroom", "combinationFunctionRoom", to_boolean),
    Field("shareable", "shareable", to_boolean),
)
ROOM_FIELDS = (
    Field("abbreviation", "abbreviation"),
    Field("description", "description"),
    Field("functionroomname", "functionRoomName", fallback="functionroomid"),
    *MEASURE_FIELDS,
    *OCCUPANCY_FIELDS,
    Field("status", "status"),
    Field("statuscode", "statusCode"),
    *FLAG_FIELDS,
    Field("startdatetime", "startdatetime", start_or_open),
    Field("enddatetime", "enddatetime", end_or_open),
)

CAPACITY_FIELD = Field("setuptypecapacity", "capacity", to_int)
SETUP_FIELDS = (
    Field("functionroomsetuptypename", "setup_name"),
    Field("functionroomdescription", "setup_description"),
    CAPACITY_FIELD,
)

# The document's three array fields, and the struct field to source column mappings for two of them.
SETUP_LIST = "functionRoomSetupTypes"
PART_LIST = "functionRoomParts"
PERIOD_LIST = "functionRoomOOO"
SETUP_ITEM = {
    "functionRoomSetupTypeName": "setup_name",
    "functionRoomSetupTypeDescription": "setup_description",
    "setUpTypeCapacity": "capacity",
}
PART_ITEM = {
    "functionRoomId": "basefunctionroomid",
    "functionRoomName": "basefunctionroomname",
}

# The document's top-level fields, in output order.
DOCUMENT_FIELDS = (
    "functionRoomId",
    "abbreviation",
    "description",
    "functionRoomName",
    *(field.target for field in MEASURE_FIELDS + OCCUPANCY_FIELDS),
    "status",
    *(field.target for field in FLAG_FIELDS),
    SETUP_LIST,
    PART_LIST,
    PERIOD_LIST,
)

FEED_TABLES = {
    "rooms": "room_headers",
    "components": "room_components",
    "setups": "room_setups",
}


class Feeds(NamedTuple):
    """The three feeds for any number of runs, each with a ``run_id`` column."""

    rooms: DataFrame
    components: DataFrame
    setups: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the raw feeds from their input tables."""
        return cls(
            *(read_table(spark, data_dir, name) for name in FEED_TABLES.values())
        )

    @classmethod
    def read_at(
        cls,
        spark: SparkSession,
        rooms_path: str,
        components_path: str,
        setups_path: str,
    ) -> Self:
        """Read the raw feeds from Parquet tables at the given paths."""
        sources = zip((rooms_path, components_path, setups_path), FEED_TABLES.values())
        return cls(*(read_table_at(spark, path, name) for path, name in sources))

    def where(self, condition: Column) -> Self:
        """Apply the same filter to all three feeds."""
        return self._make(feed.where(condition) for feed in self)

    def by_name(self) -> dict[str, DataFrame]:
        """Return the feeds as a dict keyed by feed name."""
        return self._asdict()

    def stacked_keys(self) -> DataFrame:
        """Union the run and room keys of all three feeds, tagging each row with its ``feed``."""
        rooms, components, setups = (
            df.select(lit(feed_name).alias("feed"), *RUN_ROOM_KEY)
            for feed_name, df in self.by_name().items()
        )
        return rooms.union(components).union(setups)
