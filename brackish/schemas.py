"""Schema definitions for the input tables and the published measurement table."""

from pyspark.sql.types import (
    BinaryType,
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

TEXT = StringType()
NUMBER = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BYTES = BinaryType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


# The properties of one analysis result, using the feature service's field names.
SOURCE_FIELDS = struct(
    provkodoriginal=TEXT,
    rapportkodlabb=TEXT,
    provtagningsdatum=TEXT,
    art=TEXT,
    provplatsmiljo=TEXT,
    media=TEXT,
    provtagningssyfte=TEXT,
    provplatsnamn=TEXT,
    nationellt_provplatsid=TEXT,
    provplatstyp=TEXT,
    e=NUMBER,
    n=NUMBER,
    kon=TEXT,
    antal=INT,
    organ=TEXT,
    ntlkemiparameterid=TEXT,
    matvardetal=NUMBER,
    enhet=TEXT,
    matvstd=TEXT,
    matosakerhet=NUMBER,
    analysinstrument=TEXT,
    analysmetod=TEXT,
)

FEATURES = struct(struct(feature_id=TEXT), SOURCE_FIELDS)

OBSERVATIONS = struct(struct(feature_id=TEXT, reported_at=TIMESTAMP_NTZ), SOURCE_FIELDS)

FEATURE_PAGES = struct(
    page_id=LONG,
    download_id=LONG,
    start_index=INT,
    http_status=INT,
    fetched_at=TIMESTAMP_NTZ,
    body=TEXT,
)

WORKBOOKS = struct(
    workbook_id=LONG, file_name=TEXT, received_at=TIMESTAMP_NTZ, file_bytes=BYTES
)

# Columns that hold entire file contents.
PAYLOAD_COLUMNS = frozenset({"body", "file_bytes"})

COAST_CELLS = struct(cell_row=INT, cell_col=INT)

SHEET_HEADERS = struct(sheet_column=TEXT, col_no=LONG, heading=TEXT)

# Sample-level columns of a wide sheet, included in every published reading.
SHEET_SAMPLE = struct(
    lokal=TEXT, ar=NUMBER, antal_fiskar=NUMBER, fetthalt_muskel=NUMBER
)

# The fields of a lookup file, in column order.
LOOKUP_RECORD = struct(
    contaminant=TEXT,
    substance_group=TEXT,
    contaminant_full_name=TEXT,
    contaminant_alt_name=TEXT,
    cas_number=TEXT,
    unik_parameterkod=TEXT,
    source_label=TEXT,
    archive_code=TEXT,
)

LOOKUP = struct(
    unik_parameterkod=TEXT, contaminant=TEXT, substance_group=TEXT, cas_number=TEXT
)

LOOKUP_FILES = struct(file_name=TEXT, edition=LONG, file_text=TEXT)

TISSUE_FACTORS = struct(contaminant=TEXT, perch=NUMBER, eelpout=NUMBER)

FACTOR_WORKBOOKS = struct(file_name=TEXT, edition=LONG, file_bytes=BYTES)

# An observation after the substance lookup, using the internal column names.
RESULTS = struct(
    feature_id=TEXT,
    specimen_id=TEXT,
    sample_id=TEXT,
    date=DATE,
    year=INT,
    station_name=TEXT,
    station_code=TEXT,
    provplatstyp=TEXT,
    art=TEXT,
    kon=TEXT,
    organ=TEXT,
    number_individuals=INT,
    contaminant=TEXT,
    contaminant_code=TEXT,
    substance_group=TEXT,
    cas_number=TEXT,
    value=NUMBER,
    enhet=TEXT,
    matvstd=TEXT,
    uncertainty=NUMBER,
    analysinstrument=TEXT,
    analysmetod=TEXT,
)

# The default target schema. `laboratory` holds the site type, to match the downstream dataset.
MEASUREMENTS = struct(
    specimen_id=TEXT,
    sample_id=TEXT,
    year=INT,
    month=TEXT,
    day=TEXT,
    date=DATE,
    season=TEXT,
    station_name=TEXT,
    station_code=TEXT,
    latitude=NUMBER,
    longitude=NUMBER,
    laboratory=TEXT,
    species=TEXT,
    species_en=TEXT,
    **{"class": TEXT},
    sex=TEXT,
    organ=TEXT,
    number_individuals=INT,
    contaminant=TEXT,
    contaminant_code=TEXT,
    substance_group=TEXT,
    cas_number=TEXT,
    value=NUMBER,
    unit=TEXT,
    uncertainty=NUMBER,
    loq_lod=TEXT,
    is_censored=BOOLEAN,
    fat_percentage=NUMBER,
    dry_weight_percentage=NUMBER,
)

FRACTION_COLUMNS = ("fat_percentage", "dry_weight_percentage")
POSITION_COLUMNS = ("latitude", "longitude")
