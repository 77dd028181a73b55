"""Input table schemas and column groups shared across jobs."""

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
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable fields in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def types_of(schema: StructType, *names: str) -> dict[str, DataType]:
    """Map the given field names (all fields by default) to their data types, for reuse in another schema."""
    return {name: schema[name].dataType for name in names or schema.names}


ELEMENT_SETS = schema_of(
    gp_id=LONG,
    norad_cat_id=LONG,
    epoch=TIME,
    creation_date=TIME,
    object_id=TEXT,
    object_name=TEXT,
    object_type=TEXT,
    center_name=TEXT,
    country_code=TEXT,
    rcs_size=TEXT,
    mean_motion=DOUBLE,
    mean_motion_dot=DOUBLE,
    mean_motion_ddot=DOUBLE,
    eccentricity=DOUBLE,
    bstar=DOUBLE,
    inclination=DOUBLE,
    ra_of_asc_node=DOUBLE,
    arg_of_pericenter=DOUBLE,
    mean_anomaly=DOUBLE,
    semimajor_axis=DOUBLE,
    period=DOUBLE,
    apoapsis=DOUBLE,
    periapsis=DOUBLE,
    element_set_no=LONG,
    rev_at_epoch=LONG,
    launch_date=DATE,
    decay_date=DATE,
    tle_line0=TEXT,
    tle_line1=TEXT,
    tle_line2=TEXT,
    file=LONG,
    ccsds_omm_vers=TEXT,
    comment=TEXT,
    originator=TEXT,
    ref_frame=TEXT,
    time_system=TEXT,
    mean_element_theory=TEXT,
    ephemeris_type=TEXT,
    classification_type=TEXT,
    site=TEXT,
)

# Metadata columns that describe an element set's source message, not the orbit or the object.
MESSAGE_COLUMNS = (
    "gp_id",
    "creation_date",
    "file",
    "ccsds_omm_vers",
    "comment",
    "originator",
    "ref_frame",
    "time_system",
    "mean_element_theory",
    "ephemeris_type",
    "classification_type",
    "site",
)
RETAINED_COLUMNS = tuple(
    name for name in ELEMENT_SETS.names if name not in MESSAGE_COLUMNS
)

# Object attributes in the catalog service's original casing. Table columns are lowercase.
SERVICE_ATTRIBUTES = schema_of(
    satno=LONG,
    cosparId=TEXT,
    vimpelId=LONG,
    name=TEXT,
    objectClass=TEXT,
    shape=TEXT,
    mass=DOUBLE,
    width=DOUBLE,
    height=DOUBLE,
    depth=DOUBLE,
    diameter=DOUBLE,
    span=DOUBLE,
    xSectMin=DOUBLE,
    xSectAvg=DOUBLE,
    xSectMax=DOUBLE,
)
_ATTRIBUTE_TYPES = {field.name.lower(): field.dataType for field in SERVICE_ATTRIBUTES}
_DERIVED_TYPES = {"antennas": INT, "pannels": INT, "rods": INT, "volume": DOUBLE}
ATTRIBUTES = tuple(_ATTRIBUTE_TYPES)
DERIVED_COLUMNS = tuple(_DERIVED_TYPES)

# Metrics from scoring a pair of element sets, in km and km/s. The two "covariance" columns are the
# magnitudes of the position and velocity errors; "sim" is the prediction and "actual" is the newer fit.
MEASURES = (
    "errorx",
    "errory",
    "errorz",
    "errorcross",
    "erroralong",
    "errorradial",
    "overallcovariance",
    "overallvelocitycovariance",
    "simx",
    "simy",
    "simz",
    "actualx",
    "actualy",
    "actualz",
)
SCORE_COLUMNS = ("deltat", "status", *MEASURES)

SPACE_OBJECTS = schema_of(entry_id=LONG, launch_id=TEXT, **_ATTRIBUTE_TYPES)
PAYLOAD_CATALOG = schema_of(**types_of(SPACE_OBJECTS), **_DERIVED_TYPES)

RESIDUAL_HISTORY = schema_of(
    launch_id=TEXT,
    **types_of(ELEMENT_SETS, *RETAINED_COLUMNS),
    tle_line1min1=TEXT,
    tle_line2min1=TEXT,
    deltat=DOUBLE,
    status=INT,
    **dict.fromkeys(MEASURES, DOUBLE),
)

INPUT_TABLES = {
    "element_sets": ELEMENT_SETS,
    "space_objects": SPACE_OBJECTS,
    "element_files": schema_of(
        download_id=LONG,
        norad_cat_id=LONG,
        launch_id=TEXT,
        window_start=DATE,
        window_end=DATE,
        fetched_at=TIME,
        http_status=INT,
        body=TEXT,
    ),
    "catalog_pages": schema_of(
        page_id=LONG,
        fetch_id=LONG,
        launch_id=TEXT,
        page_number=INT,
        fetched_at=TIME,
        http_status=INT,
        body=TEXT,
    ),
    "launch_list": schema_of(list_position=LONG, launch_id=TEXT),
    "ignored_objects": schema_of(norad_cat_id=LONG, reason=TEXT),
    "refresh_requests": schema_of(
        request_id=LONG,
        launch_id=TEXT,
        window_start=TIME,
        window_end=TIME,
        force_regen=BOOLEAN,
    ),
    "band_ranges": schema_of(
        band_id=LONG,
        band_set=TEXT,
        measure=TEXT,
        band=TEXT,
        lower_bound=DOUBLE,
        upper_bound=DOUBLE,
    ),
    "field_notes": schema_of(
        field_name=TEXT, field_group=TEXT, unit=TEXT, description=TEXT
    ),
}
