"""Feature and label definitions, and the train/validation/test split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.checks import collect_bounded, check_equal
from offblock.prepare.weather import MEASURES
from offblock.threads import map_concurrently

LABEL = "dep_del15"

HELD_OUT_YEAR = 2019
TRAIN_SHARE = 0.8
SEED = 42

# Sanity limit: a higher cardinality means that the column does not contain years.
MAX_YEARS = 200

_HASH_BUCKETS = 1 << 30

# Feature names, as a sequence or a comma-separated string.
FeatureNames = str | Sequence[str]


@dataclass(frozen=True)
class Features:
    """A model's input columns: unordered categorical features as strings and numeric features as integers."""

    categories: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()

    @classmethod
    def of_table(cls, examples_df: DataFrame) -> Features:
        """Infer the features from the schema: strings are categorical, and ints and doubles are numeric."""
        dtypes = {
            name: dtype
            for name, dtype in examples_df.dtypes
            if name not in ("flight_id", "split_name", LABEL)
        }
        categorical_columns = tuple(
            name for name, dtype in dtypes.items() if dtype == "string"
        )
        return cls(
            categorical_columns,
            tuple(name for name, dtype in dtypes.items() if dtype in ("int", "double")),
        )

    def only(self, names: FeatureNames) -> Features:
        """Select the named features. Raises ``ValueError`` for an empty list or an unknown name, including the label."""
        requested = (
            [name.strip() for name in names.split(",")]
            if isinstance(names, str)
            else list(names)
        )
        unknown = [name for name in requested if name not in self.names]
        if unknown or not requested:
            raise ValueError(
                f"{unknown or 'an empty list'} cannot be features; choose from {', '.join(self.names)}"
            )
        return Features(
            *(
                tuple(name for name in group if name in requested)
                for group in (self.categories, self.numbers)
            )
        )

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.categories, *self.numbers)

    @property
    def table_columns(self) -> tuple[str, ...]:
        """The feature columns plus the flight ID, the year used for splitting, and the label."""
        return tuple(dict.fromkeys(("flight_id", "year", *self.names, LABEL)))


# All features available before departure. The flight's own delays and actual arrival would leak the label.
ALL_FEATURES = Features(
    categories=(
        "year",
        "quarter",
        "month",
        "day_of_month",
        "day_of_week",
        "op_unique_carrier",
        "op_carrier_fl_num",
        "origin",
        "dest",
        "crs_dep_time_hour",
        "crs_arr_time_hour",
        "pr_arr_del15",
    ),
    numbers=("distance", *MEASURES),
)

# The twelve features used by the tuned models.
SELECTED_FEATURES = Features(
    categories=(
        "pr_arr_del15",
        "crs_dep_time_hour",
        "op_unique_carrier",
        "origin",
        "crs_arr_time_hour",
        "dest",
        "month",
        "day_of_week",
    ),
    numbers=("distance", "dew_temp", "precipitation", "tmp_temp"),
)


def resolve_features(names: FeatureNames | None) -> Features:
    """Return the named subset of ``ALL_FEATURES``, or ``SELECTED_FEATURES`` if ``names`` is None."""
    return SELECTED_FEATURES if names is None else ALL_FEATURES.only(names)


def build_labelled_examples(flights_df: DataFrame, features: Features) -> DataFrame:
    """Select and cast the model columns, dropping unlabelled flights. Numeric features are truncated toward zero."""
    dtypes = dict.fromkeys(features.categories, "string") | dict.fromkeys(
        features.numbers, "int"
    )
    typed_df = flights_df.withColumns(
        {name: F.expr(f"try_cast({name} AS {dtype})") for name, dtype in dtypes.items()}
    )
    return typed_df.filter(f"{LABEL} IS NOT NULL").selectExpr(*features.table_columns)


def filter_year(df: DataFrame, year: int) -> DataFrame:
    return df.filter(f"year = '{year}'")


def exclude_year(df: DataFrame, year: int) -> DataFrame:
    return df.filter(f"year != '{year}'")


def deterministic_uniform(salt: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) for each flight. Different salts give independent values.

    The value is a hash of ``flight_id``, so unlike ``rand`` and ``randomSplit`` it is unaffected by
    row order, file layout and task retries.
    """
    return F.expr(
        f"pmod(xxhash64({seed}, '{salt}', flight_id), {_HASH_BUCKETS}) / {_HASH_BUCKETS}"
    )


def with_split(
    examples_df: DataFrame,
    test_year: int = HELD_OUT_YEAR,
    train_fraction: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name``: ``test`` for the test year, and a hash-based ``train`` or ``validation`` for the rest."""
    split_name = F.when(F.expr(f"year = '{test_year}'"), "test").when(
        deterministic_uniform("split", seed) < train_fraction, "train"
    )
    return examples_df.withColumn("split_name", split_name.otherwise("validation"))


def split(splits_df: DataFrame, name: str) -> DataFrame:
    return splits_df.filter(f"split_name = '{name}'")


def check_splits(written_df: DataFrame, expected_df: DataFrame, test_year: int) -> None:
    """Fail unless row counts match per split and year, and the test split consists of exactly the test year's rows."""

    def count_by_split_and_year(splits_df: DataFrame) -> dict[tuple[str, str], int]:
        counts = collect_bounded(
            splits_df.groupBy("split_name", "year").count(),
            3 * MAX_YEARS,
            "years of the sets",
        )
        return {(name, year): row_count for name, year, row_count in counts}

    actual, expected = map_concurrently(
        written_df.sparkSession, count_by_split_and_year, [written_df, expected_df]
    )
    check_equal("rows per set and year after reading back", actual, expected)
    misassigned = [
        (name, year)
        for name, year in actual
        if (name == "test") != (year == str(test_year))
    ]
    check_equal("years in the wrong set", misassigned, [])
