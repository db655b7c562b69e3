"""Course module metadata."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.ordering import first_n_per_key
from tallyloom.sources.json_documents import explode_json_array
from tallyloom.sources.tables import Folders, read_saved_files

COURSE_MODULE_COUNT = 7
SAVED_MODULE_SCHEMA = "struct<slug: string, title: string>"


def read_module_titles(spark: SparkSession, source: Folders) -> DataFrame:
    """Read the ``title`` of each module ``slug`` from the saved module files, keeping the first occurrence."""
    entries = explode_json_array(
        read_saved_files(spark, source, "modules"), SAVED_MODULE_SCHEMA
    )
    modules = entries.select("save_no", "file_id", "entry_no", "entry.*").dropna()
    return first_n_per_key(
        modules, ["slug"], ["save_no", "file_id", "entry_no"]
    ).select("slug", "title")
