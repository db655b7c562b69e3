"""Load raw manifest CSV files, which may contain malformed records, into typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    get,
    isnotnull,
    isnull,
    size,
    when,
)
from pyspark.sql.types import StructType

from tallyloom.functions.categories import derive_tier
from tallyloom.functions.numbers import parse_integer, parse_number
from tallyloom.session import materialize
from tallyloom.sources.csv_files import parse_csv_records
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_saved_files

_PARSERS = {"long": parse_integer, "integer": parse_integer, "double": parse_number}


def parse_manifest_records(files: DataFrame) -> DataFrame:
    """Parse records into typed columns by position, with the raw ``fields`` and any error in ``problem``."""
    schema = StructType.fromDDL(SCHEMAS["passengers"])
    records = parse_csv_records(files.drop("site_id", "saved_at", "save_no"), "payload")
    records = records.withColumn(
        "_cells", when(size("fields") == len(schema), col("fields"))
    )

    typed_columns, parse_failures = {}, []
    for index, field in enumerate(schema):
        typed_columns[field.name] = raw_value = get("_cells", index)
        if parser := _PARSERS.get(field.dataType.typeName()):
            typed_columns[field.name] = parser(raw_value).cast(field.dataType)
            parse_failures.append(isnotnull(raw_value) & isnull(field.name))
    error_checks = {
        "field_count": isnull("_cells"),
        "bad_number": array_contains(array(*parse_failures), True),
    }
    return (
        records.withColumns(typed_columns)
        .withColumn("problem", derive_tier(error_checks))
        .drop("_cells")
    )


def passenger_csv_load(spark: SparkSession, source: Folders) -> DataFrame:
    """Load every record of the saved manifest files as a typed row, flagging schema violations in ``problem``.

    A ``field_count`` error nulls all twelve values; a ``bad_number`` error nulls only the unparseable ones.
    """
    return parse_manifest_records(
        read_saved_files(spark, source, "passenger_csv", in_pieces=True)
    ).drop("fields")


def run_passenger_csv_load(spark: SparkSession, source: Folders, output: str) -> None:
    """Write valid records to ``loaded_passengers`` and invalid records' raw fields to ``passenger_quarantine``.

    Reads the ``passenger_csv`` folder, falling back to saved files of that kind.
    """
    records = materialize(
        parse_manifest_records(
            read_saved_files(spark, source, "passenger_csv", in_pieces=True)
        )
    )
    is_valid = isnull("problem")
    publish(
        output,
        loaded_passengers=records.filter(is_valid).drop("fields", "problem"),
        passenger_quarantine=records.filter(~is_valid).select(
            "file_id", "record_no", "problem", "fields"
        ),
    )
