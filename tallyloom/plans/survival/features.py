"""Feature engineering for the passenger manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions.categories import Bins, cut, derive_tier, map_values
from tallyloom.functions.text import WHITESPACE_PATTERN, extract_first_match
from tallyloom.operators.clean import blanks_to_null, impute_median, impute_mode, qcut
from tallyloom.sources.tables import Folders, read_table

# Names have the format "Family, Title. Given". Titles not in TITLE_MAPPING map to RARE_TITLE.
TITLE_PATTERN = rf",{WHITESPACE_PATTERN}*([^.]+)\."
TITLE_MAPPING = {
    "Mr": "Mr",
    "Mrs": "Mrs",
    "Mme": "Mrs",
    "Miss": "Miss",
    "Mlle": "Miss",
    "Ms": "Miss",
    "Master": "Master",
}
RARE_TITLE = "Rare"
MAX_SMALL_FAMILY_SIZE = 4
AGE_BANDS = Bins(
    (0, 12, 18, 35, 60, 100), names=("child", "teen", "young", "middle", "senior")
)
FARE_BAND_COUNT = 4


def read_manifest(spark: SparkSession, source: Folders) -> DataFrame:
    """Read passengers from Parquet or CSV with a header, converting empty strings and non-finite numbers to null."""
    return blanks_to_null(read_table(spark, source, "passengers"))


def derive_features(passengers: DataFrame) -> DataFrame:
    """Add the row-level features: title, family size, family group and age band."""
    family_size = col("sib_sp").cast("bigint") + col("parch") + 1
    family_groups = {
        "alone": family_size == 1,
        "small": family_size <= MAX_SMALL_FAMILY_SIZE,
    }
    return passengers.withColumns(
        {
            "title": map_values(
                extract_first_match("full_name", TITLE_PATTERN),
                TITLE_MAPPING,
                RARE_TITLE,
            ),
            "family_size": family_size,
            "family_group": derive_tier(family_groups, "large"),
            "age_band": cut("age", AGE_BANDS),
        }
    )


def build_features(passengers: DataFrame) -> tuple[DataFrame, list[float]]:
    """Impute age, fare and port, then derive all features. Return the features and the fare quartile edges."""
    imputed = impute_mode(impute_median(passengers, ["age", "fare"]), ["embarked"])
    return qcut(derive_features(imputed), "fare", FARE_BAND_COUNT, "fare_band")


def passenger_features(spark: SparkSession, source: Folders) -> DataFrame:
    """Return each passenger's imputed age, fare and port, plus title, family features, age band and fare quartile."""
    features, _ = build_features(read_manifest(spark, source))
    derived_columns = ["title", "family_size", "family_group", "age_band", "fare_band"]
    return features.select("passenger_id", "age", "fare", "embarked", *derived_columns)
