"""The receiving side of the export: load files back to relational tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuekit.operators.envelope import DOCUMENT_FIELDS
from venuekit.operators.nest import PART_ELEMENT, SETUP_ELEMENT
from venuekit.plans.export import LOAD_NAMES
from venuekit.plans.rooms import document_schema
from venuekit.sources import delimited

RECORD = ("RUN_ID", "PROPERTY_CODE", "JSON_ID")
UNREADABLE = "_unreadable"
WINDOW_ELEMENT = "functionRoomOOO"
#: Each table of elements: the document's array and the columns made of its fields.
ELEMENTS = {
    "setup": (SETUP_ELEMENT, {"name": "functionRoomSetupTypeName", "description": "functionRoomSetupTypeDescription",
                              "capacity": "setUpTypeCapacity"}),
    "part": (PART_ELEMENT, {"part_id": "functionRoomId", "name": "functionRoomName"}),
    "outage": (WINDOW_ELEMENT, {"window_start": "startDateTime", "window_end": "endDateTime"}),
}


def read_records(spark: SparkSession, folder: str, names: DataFrame) -> DataFrame:
    """Load records of all folders ``<folder>/<load folder name>/`` with the
    RUN_ID that ``names`` (see ``output_folder_names``) gives for the folder."""
    records = delimited.read_load_file(spark, f"{folder}/*", LOAD_NAMES).withColumn(
        "output", F.url_decode(F.regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+$", 1)))
    return records.join(names.withColumnRenamed("_run", "RUN_ID"), "output", "left").drop("output")


def split_records(records: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write the tables ``room``, ``setup``, ``part``, ``outage`` and
    ``rejected`` below ``output`` and return them.

    A record's JSON is parsed once, into a table of nested documents; the other
    tables are made of its columns. Elements carry their record's keys and
    their position ``n`` in the array, from 0. Repeated records and empty
    elements are kept. Records without readable JSON are set aside, unchanged."""
    spark = records.sparkSession
    schema = T.StructType([*document_schema().fields, T.StructField(UNREADABLE, T.StringType())])
    parsed = F.from_json("JSON_CONTENT", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": UNREADABLE})
    records.withColumn("document", parsed).withColumn(
        "rejected", F.col("document").isNull() | F.col(f"document.{UNREADABLE}").isNotNull()
    ).write.partitionBy("rejected").parquet(f"{output}/documents")
    documents = spark.read.schema(T.StructType([
        *records.schema.fields, T.StructField("document", schema), T.StructField("rejected", T.BooleanType()),
    ])).parquet(f"{output}/documents")
    read = documents.where("not rejected")
    arrays = [array for array, _ in ELEMENTS.values()]
    tables = {
        "rejected": documents.where("rejected").drop("document", "rejected"),
        "room": read.select(*(c for c in records.columns if c != "JSON_CONTENT"), F.struct(
            *(f"document.{c}" for c in DOCUMENT_FIELDS if c not in arrays)).alias("room")),
    }
    for kind, (array, columns) in ELEMENTS.items():
        tables[kind] = read.select(*RECORD, F.posexplode(f"document.{array}").alias("n", "element")).select(
            *RECORD, "n", *(F.col(f"element.{field}").alias(name) for name, field in columns.items()))
    for name, table in tables.items():
        table.write.parquet(f"{output}/{name}")
    return {name: spark.read.parquet(f"{output}/{name}") for name in tables}


def elements(tables: dict[str, DataFrame]) -> DataFrame:
    """The setups, parts and outages of all records as one table with ``kind``."""
    types = {"name": "string", "description": "string", "capacity": "int", "part_id": "string",
             "window_start": "string", "window_end": "string"}
    columns = [*RECORD, "kind", "n", *types]
    result = None
    for kind in ELEMENTS:
        rows = tables[kind].withColumn("kind", F.lit(kind))
        rows = rows.withColumns({c: F.lit(None).cast(t) for c, t in types.items() if c not in rows.columns}).select(columns)
        result = rows if result is None else result.union(rows)
    return result
