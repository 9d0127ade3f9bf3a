"""Encode model frame rows as the ``features`` vectors used for both training and scoring.

Both encoders use the same vocabulary, which is fitted on training rows only and saved with the
model. Both assign each known key value a unique code, treat keys as unordered categories, and
handle unseen values at scoring time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowcast.operators.joins import broadcast_if_small
from stowcast.operators.ranking import add_row_number
from stowcast.schema import SERIES_KEYS
from stowcast.sources.tables import read_table, write_table

FEATURES_COLUMN = "features"
SLOT_COLUMNS = tuple(f"{key}_slot" for key in SERIES_KEYS)

# The type tag that Spark's VectorUDT uses for sparse vectors.
_SPARSE_VECTOR_TYPE = 0


@dataclass(frozen=True)
class KeyVocabulary:
    """Maps each known series key value to an index (``slot``), ordered by key and then by value.

    The vocabulary is joined as a DataFrame and never collected, so it can be arbitrarily large.
    """

    table: DataFrame
    sizes: tuple[int, ...]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "KeyVocabulary":
        values = train_df.select(
            F.posexplode(F.array(*SERIES_KEYS)).alias("key", "value")
        )
        ranked = add_row_number(values.distinct(), ["key", "value"])
        slot = (F.col("position") - 1).cast("int").alias("slot")
        return cls._counted(ranked.select("key", "value", slot))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KeyVocabulary":
        return cls._counted(read_table(spark, path, "key int, value string, slot int"))

    @classmethod
    def _counted(cls, table: DataFrame) -> "KeyVocabulary":
        sizes = (F.count_if(F.col("key") == i) for i in range(len(SERIES_KEYS)))
        return cls(table, tuple(table.agg(*sizes).first()))

    def save(self, path: str) -> None:
        write_table(self.table, path)

    def add_slots(self, df: DataFrame) -> DataFrame:
        """Add the ``SLOT_COLUMNS``, which are null for unknown values."""
        encoded = df
        for i, (key, slot) in enumerate(zip(SERIES_KEYS, SLOT_COLUMNS)):
            lookup_df = (
                self.table.filter(F.col("key") == i)
                .select("value", "slot")
                .toDF(key, slot)
            )
            encoded = encoded.join(
                broadcast_if_small(lookup_df, self.sizes[i]), key, "left"
            )
        return encoded.select(*df.columns, *SLOT_COLUMNS)


@dataclass(frozen=True)
class CategoryEncoder:
    """Encodes each key as a few categorical features, which trees split by subsets of levels.

    Spark's trees keep every feature of every row in memory and scan it at each tree level, so
    this is far cheaper than one-hot encoding. A feature has at most ``bins`` levels, one of them
    reserved for unknown values. Higher-cardinality keys use base-N encoding, whose digits together
    identify each value: with 255 bins, three digits cover 16 million warehouses.
    """

    numeric: tuple[str, ...]
    vocabulary: KeyVocabulary
    bins: int = 255

    kind = "category"

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features`` and the ``SLOT_COLUMNS``."""
        encoded, digit_columns = self.add_digits(df)
        return self.assemble(encoded, digit_columns).drop(*digit_columns)

    def add_digits(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add the ``SLOT_COLUMNS`` and digit columns; return the result and the digit names."""
        digits = {
            name: digit
            for key_digits in self._digits()
            for name, digit in key_digits.items()
        }
        return self.vocabulary.add_slots(df).select("*", *digits.values()), list(digits)

    def assemble(self, encoded: DataFrame, digit_columns: list[str]) -> DataFrame:
        """Assemble ``features`` from ``digit_columns`` followed by the numeric features."""
        inputs = [*digit_columns, *self.numeric]
        assembler = VectorAssembler(
            inputCols=inputs, outputCol=FEATURES_COLUMN, handleInvalid="keep"
        )
        return assembler.transform(encoded)

    def key_codes(self) -> list[Column]:
        """Return one array column per key, holding the digits that encode its slot."""
        return [
            F.array(*key_digits.values()).cast("array<int>")
            for key_digits in self._digits()
        ]

    def _digits(self) -> Iterator[dict[str, Column]]:
        """Yield each key's categorical feature columns, keyed by column name."""
        first_slot = 0
        for slot, size in zip(SLOT_COLUMNS, self.vocabulary.sizes):
            base, num_digits = _choose_base_and_digits(size, max(self.bins - 1, 2))
            # With one or two training rows, there are too few bins even for a binary categorical.
            ml_attr = (
                {"type": "nominal", "num_vals": base + 1} if base < self.bins else {}
            )
            digits = {}
            for position in range(num_digits):
                name = f"{slot}_digit_{position}"
                digit = F.floor((F.col(slot) - first_slot) / base**position) % base
                level = F.coalesce(digit, F.lit(base)).cast("double")
                digits[name] = level.alias(name, metadata={"ml_attr": ml_attr})
            yield digits
            first_slot += size


def _choose_base_and_digits(size: int, max_base: int) -> tuple[int, int]:
    """Return ``(base, num_digits)`` for ``size`` values, minimizing digits first and then base."""
    num_digits = next(n for n in count(1) if max_base**n >= size)
    return next(base for base in count(1) if base**num_digits >= size), num_digits


@dataclass(frozen=True)
class IndicatorEncoder:
    """One-hot encodes the keys into a sparse vector, followed by the numeric features.

    An unknown value sets no indicator.
    """

    numeric: tuple[str, ...]
    vocabulary: KeyVocabulary

    kind = "indicator"

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features`` and the ``SLOT_COLUMNS``, which hold each key's one-hot index."""
        num_indicators = sum(self.vocabulary.sizes)
        size = num_indicators + len(self.numeric)
        slots = F.array_compact(F.array(*SLOT_COLUMNS))
        indices = F.concat(slots, F.lit(list(range(num_indicators, size))))
        numeric_values = [
            F.coalesce(name, F.lit(float("nan"))) for name in self.numeric
        ]
        values = F.concat(
            F.array_repeat(F.lit(1.0), F.size(slots)), F.array(*numeric_values)
        )
        vector = _sparse_vector(size, indices, values)
        return self.vocabulary.add_slots(df).withColumn(FEATURES_COLUMN, vector)

    def key_codes(self) -> list[Column]:
        """Return one array column per key, holding its one-hot index or empty if it is unknown."""
        return [F.array_compact(F.array(slot)) for slot in SLOT_COLUMNS]


Encoder = CategoryEncoder | IndicatorEncoder


def make_encoder(
    kind: str, numeric_columns: tuple[str, ...], vocabulary: KeyVocabulary, bins: int
) -> Encoder:
    """Create an encoder of the given ``kind`` for an estimator that uses ``bins`` bins."""
    if kind == CategoryEncoder.kind:
        return CategoryEncoder(numeric_columns, vocabulary, bins)
    if kind == IndicatorEncoder.kind:
        return IndicatorEncoder(numeric_columns, vocabulary)
    raise ValueError(
        f"key_encoding must be {CategoryEncoder.kind} or {IndicatorEncoder.kind}"
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector column from its size, indices and values.

    Spark cannot cast to ``VectorUDT``, so the struct goes through an identity Arrow UDF with that
    return type. ``OneHotEncoder`` is avoided because it stores metadata for every slot in the
    schema, which overflows for large vocabularies.
    """
    vector_struct = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).cast("byte").alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return F.arrow_udf(lambda batch: batch, VectorUDT())(vector_struct)


def describe_vectors(encoded: DataFrame) -> DataFrame:
    """Replace ``features`` with its size, non-zero count and L1 norm."""
    unwrapped = encoded.withColumn(FEATURES_COLUMN, F.unwrap_udt(FEATURES_COLUMN))
    values = F.col(FEATURES_COLUMN)["values"]
    return unwrapped.withColumns(
        {
            "vector_size": F.coalesce(F.col(FEATURES_COLUMN)["size"], F.size(values)),
            "nonzero_count": F.size(F.array_remove(values, 0.0)),
            "absolute_sum": F.aggregate(
                values, F.lit(0.0), lambda acc, x: acc + F.abs(x)
            ),
        }
    ).drop(FEATURES_COLUMN)
