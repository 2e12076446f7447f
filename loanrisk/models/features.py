"""Feature encoding for loan records: code normalization, mean imputation and category indexing.

The encoding matches MLlib's Imputer and StringIndexer. It is kept as plain tables so that it can
be reported and persisted, handles all-null features, and does not require a feature's categories
to fit in memory.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    grouping,
    isnull,
    lit,
    struct,
    substring,
)
from pyspark.sql.types import StructField, StructType

from loanrisk.functions.bands import MISSING, normalize_code
from loanrisk.models.categories import CategoryLookup
from loanrisk.operators.macro import with_indicators
from loanrisk.operators.ordering import running_totals
from loanrisk.operators.panel import with_bands, with_label
from loanrisk.operators.small_tables import collect_if_small, create_local_df
from loanrisk.schemas import (
    BAND_FEATURES,
    CATEGORICAL_FEATURES,
    CODE_FEATURES,
    DELINQUENCY_COLUMN,
    FEATURES,
    NUMERIC_FEATURES,
    require_columns,
)
from loanrisk.session import run_concurrently, short_methods
from loanrisk.sources.scratch import materialize, materialize_in_partitions

_CATEGORY_KEY = ("feature", "category")


def build_model_inputs(records: DataFrame, macro_months: DataFrame) -> DataFrame:
    """Add the label, band features and macro indicators to records with a ``month`` column."""
    return with_indicators(with_label(with_bands(records)), macro_months)


def normalize_categories(
    records: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    null_as_missing: bool = False,
) -> DataFrame:
    """Replace placeholder codes in the given features with 'Missing'."""
    require_columns(records, features)
    return records.withColumns(
        {name: normalize_code(name, null_as_missing) for name in features}
    )


@dataclass(frozen=True)
class TrainingOptions:
    """Options for handling missing values in the training data.

    Attributes:
        drop_unknown_status: Drop records with a null delinquency status, whose label defaults to 0.
        null_as_missing: Treat null codes as 'Missing', both in training and in the saved model.
    """

    drop_unknown_status: bool = False
    null_as_missing: bool = False

    def rows(self, records: DataFrame) -> DataFrame:
        """Return the training records with these options applied."""
        df = (
            records.dropna(subset=DELINQUENCY_COLUMN)
            if self.drop_unknown_status
            else records
        )
        return (
            normalize_categories(df, null_as_missing=True)
            if self.null_as_missing
            else df
        )

    def terms(self, fitted_terms: DataFrame) -> DataFrame:
        """Return the terms to save, so that scoring handles null codes the same way as training."""
        if not self.null_as_missing:
            return fitted_terms
        null_terms = fitted_terms.filter(col("category") == MISSING).drop("category")
        return fitted_terms.unionByName(null_terms, allowMissingColumns=True)


def compute_numeric_means(
    records: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return each feature's non-null count, null count and mean (0 if all values are null)."""
    summaries = (
        expr(
            f"struct(count({name}) AS known_count, count(*) - count({name}) AS null_count, "
            f"zeroifnull(avg({name})) AS fill_value) AS {name}"
        )
        for name in features
    )
    by_feature = records.agg(*summaries).unpivot([], None, "feature", "summary")
    return by_feature.select("feature", "summary.*")


def category_indexes(records: DataFrame) -> DataFrame:
    """Index each feature's categories from 0 by descending frequency, breaking ties by name.

    Each feature's last index has a null category and is the bucket for null and unseen values.
    """
    # Pre-aggregate so that the unpivot runs on thousands of groups instead of on every record.
    combinations = records.groupingSets(
        [CODE_FEATURES, BAND_FEATURES], *CATEGORICAL_FEATURES
    ).agg(
        count("*").alias("count"), (grouping(CODE_FEATURES[0]) == 0).alias("of_codes")
    )
    seen = combinations.unpivot(["count", "of_codes"], None, *_CATEGORY_KEY)
    seen = seen.filter(col("of_codes") == col("feature").isin(*CODE_FEATURES)).drop(
        "of_codes"
    )
    unseen_buckets = create_local_df(
        records.sparkSession,
        [(0, name, None) for name in CATEGORICAL_FEATURES],
        "count bigint, feature string, category string",
    )
    counts = (
        seen.union(unseen_buckets)
        .withColumn("category", normalize_code("category"))
        .groupBy(*_CATEGORY_KEY)
        .agg(F.sum("count").alias("row_count"), lit(1).alias("categories"))
    )
    order_by = [isnull("category"), desc("row_count"), "category"]
    slice_key = struct(
        isnull("category"), -col("row_count"), substring("category", 1, 4)
    )
    ranked = running_totals(
        counts, order_by, ["feature"], sums=["categories"], slice_by=slice_key
    )
    index = col("categories_before").cast("int").alias("category_index")
    return ranked.select(*_CATEGORY_KEY, index, "row_count")


@dataclass(frozen=True)
class FeatureEncoder:
    """Means, standard deviations and category indexes fitted on the training data."""

    row_count: int
    means: dict[str, float]
    spreads: dict[str, float]
    indexes: DataFrame
    last_buckets: dict[str, int]
    lookup: CategoryLookup

    @classmethod
    def fit(
        cls, records: DataFrame, numeric_cols: Sequence[str] = NUMERIC_FEATURES
    ) -> Self:
        """Fit the encoder on records with all 28 features. The two scans read different columns."""
        require_columns(records, FEATURES)
        moments = (
            f"array({', '.join(f'zeroifnull({moment}({name}))' for name in numeric_cols)})"
            for moment in ("avg", "stddev_pop")
        )
        (row_count, means, stddevs), indexes = run_concurrently(
            records.sparkSession,
            records.selectExpr("count(*)", *moments).first,
            lambda: materialize(category_indexes(records), "category-indexes"),
        )
        lookup_df = indexes.drop("row_count")
        rows = collect_if_small(lookup_df)
        index_rows = rows or lookup_df.filter(isnull("category")).collect()
        return cls(
            row_count,
            dict(zip(numeric_cols, means)),
            dict(zip(numeric_cols, stddevs)),
            indexes,
            {
                feature: index
                for feature, category, index in index_rows
                if category is None
            },
            CategoryLookup(lookup_df, rows),
        )

    def with_indexes(self, records: DataFrame) -> DataFrame:
        """Add ``<feature>_index`` for every categorical feature."""
        indexed = self.lookup.attach(records, CATEGORICAL_FEATURES, "_index")
        return indexed.withColumns(
            {
                f"{name}_index": expr(f"coalesce({name}_index, {unseen_index})")
                for name, unseen_index in self.last_buckets.items()
            }
        )

    def numbers(self) -> list[Column]:
        """Return the numeric feature columns with nulls imputed by the training mean."""
        return [
            coalesce(name, lit(self.means[name])).alias(name)
            for name in NUMERIC_FEATURES
        ]

    def encode(self, records: DataFrame) -> DataFrame:
        """Add a ``features`` array: the 17 numeric features, then the 11 category indexes."""
        index_cols = [f"{name}_index" for name in CATEGORICAL_FEATURES]
        features = array(*self.numbers(), *index_cols)
        return (
            self.with_indexes(records)
            .withColumn("features", features)
            .drop(*index_cols)
        )

    def dummy_counts(self) -> dict[str, int]:
        """Return the cardinality of each feature that has categories, in ``one_hot`` order."""
        return {
            name: size
            for name in CATEGORICAL_FEATURES
            if (size := self.last_buckets[name])
        }

    def one_hot(self, records: DataFrame, numeric_cols: Sequence[Column]) -> DataFrame:
        """Add ``features``: ``numeric_cols`` followed by the one-hot encoded categories.

        The column is a struct in Spark's sparse vector layout, so ``training_vectors`` can read it
        back as a vector. Null and unseen categories are encoded as all zeros.
        """
        sizes = self.dummy_counts()
        *offsets, vector_size = accumulate(sizes.values(), initial=len(numeric_cols))
        indices = [lit(i) for i in range(len(numeric_cols))]
        values = list(numeric_cols)
        for offset, (name, size) in zip(offsets, sizes.items()):
            indices.append(expr(f"{offset} + least(int({name}_index), {size - 1})"))
            values.append(expr(f"double({name}_index < {size})"))
        vector = struct(
            lit(0).cast("tinyint").alias("type"),
            lit(vector_size).alias("size"),
            array(*indices).alias("indices"),
            array(*values).alias("values"),
        )
        return self.with_indexes(records).select(
            *records.columns, vector.alias("features")
        )


def training_vectors(examples: DataFrame, label_col: str) -> DataFrame:
    """Materialize the label and ``features`` vector for MLlib in partitions of bounded size.

    MLlib caches each task's vectors as one block and reads that block on every iteration.
    """
    schema = StructType(
        [examples.schema[label_col], StructField("features", VectorUDT())]
    )
    with short_methods(examples.sparkSession):
        return materialize_in_partitions(
            examples.select(schema.names), "training-vectors", schema
        )
