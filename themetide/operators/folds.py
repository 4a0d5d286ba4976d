"""Expanding-window cross-validation: each fold trains on a prefix of the ordered rows and validates on what follows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from themetide.functions.numeric import history_window
from themetide.operators.ordering import with_running_total
from themetide.operators.panel import session_numbers, trading_calendar
from themetide.operators.signals import THEME_DAY
from themetide.settings import ModelSettings
from themetide.sources.frames import empty_frame
from themetide.sources.scratch import materialize


@dataclass(frozen=True)
class ClassBalance:
    """Row counts per label in a training set."""

    n_negative: int
    n_positive: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassBalance":
        return cls(
            *df.agg(count_if(col("label") == 0), count_if(col("label") == 1)).first()
        )

    @property
    def n_rows(self) -> int:
        return self.n_negative + self.n_positive

    @property
    def n_classes(self) -> int:
        return (self.n_negative > 0) + (self.n_positive > 0)

    def weight(self) -> Column:
        """Return the sample weight that gives each class the same total weight."""
        class_count = when(col("label") == 1, float(self.n_positive)).otherwise(
            float(self.n_negative)
        )
        return try_divide(lit(self.n_rows), class_count * self.n_classes)


@dataclass(frozen=True)
class Fold:
    """A fold that trains on positions below ``train_end`` and validates on those in ``validated``."""

    number: int
    train_end: int
    validated: range
    balance: ClassBalance

    def trains(self) -> Column:
        return col("position") < self.train_end

    def validates(self) -> Column:
        return col("position").between(self.validated.start, self.validated.stop - 1)


@dataclass(frozen=True)
class Split:
    """A materialized training set with a ``position`` column, and its folds as ranges of that column."""

    rows: DataFrame
    folds: list[Fold]

    @property
    def fittable_folds(self) -> list[Fold]:
        """The folds whose training rows contain both classes."""
        return [fold for fold in self.folds if fold.balance.n_classes == 2]


def _build_split(indexed: DataFrame, n_positions: int, n_folds: int, gap: int) -> Split:
    rows = materialize(indexed)
    fold_size = n_positions // (n_folds + 1)
    if fold_size == 0:
        return Split(rows, [])
    validation_starts = range(n_positions - n_folds * fold_size, n_positions, fold_size)

    def count_training_labels(start: int) -> Column:
        return array(
            *(
                count_if((col("position") < start - gap) & (col("label") == y))
                for y in (0, 1)
            )
        )

    counts_by_fold = rows.agg(*map(count_training_labels, validation_starts)).first()
    folds = [
        Fold(
            number,
            start - gap,
            range(start, start + fold_size),
            ClassBalance(*label_counts),
        )
        for number, (start, label_counts) in enumerate(
            zip(validation_starts, counts_by_fold), start=1
        )
    ]
    return Split(rows, folds)


def split_by_position(
    training: DataFrame, n_folds: int = ModelSettings.n_folds
) -> Split:
    """Build folds of equal row counts, ordered by theme then date. Training rows may postdate validation rows."""
    sizes = training.groupBy("cluster_id").agg(count("*").alias("n_rows"))
    end_offsets = with_running_total(
        sizes, "rows_so_far", col("n_rows"), ["cluster_id"]
    )
    position = (
        col("rows_so_far")
        - col("n_rows")
        + row_number().over(history_window("cluster_id"))
        - 1
    )
    indexed = training.join(end_offsets, "cluster_id").select(
        *training.columns, position.alias("position")
    )
    return _build_split(indexed, training.count(), n_folds, gap=0)


def split_by_date(
    training: DataFrame,
    n_folds: int = ModelSettings.n_folds,
    gap: int = ModelSettings.horizon,
) -> Split:
    """Build folds of whole dates, purging the ``gap`` dates before each validation period to prevent label leakage."""
    calendar = trading_calendar(training)
    positions = session_numbers(training.sparkSession, calendar).withColumnRenamed(
        "session", "position"
    )
    return _build_split(
        training.join(positions, "trade_date"), len(calendar), n_folds, gap
    )


def split_training_set(
    training: DataFrame, settings: ModelSettings = ModelSettings()
) -> Split:
    """Split according to ``settings.fold_order``. Materialize ``training`` first, as it is read several times."""
    if settings.fold_order == "date":
        return split_by_date(training, settings.n_folds, settings.horizon)
    return split_by_position(training, settings.n_folds)


def fold_rows(split: Split) -> DataFrame:
    """Return one row per fold and theme-day in that fold, with its role and, for training rows, its weight."""
    if not split.folds:
        schema = "fold int, cluster_id bigint, trade_date date, fold_role string, label int, weight double"
        return empty_frame(split.rows.sparkSession, schema)
    roles = [
        struct(
            lit(fold.number).alias("fold"),
            when(fold.trains(), "train")
            .when(fold.validates(), "validate")
            .alias("fold_role"),
            when(fold.trains(), fold.balance.weight()).alias("weight"),
        )
        for fold in split.folds
    ]
    assigned = split.rows.select(*THEME_DAY, "label", inline(array(*roles))).where(
        col("fold_role").isNotNull()
    )
    return assigned.select("fold", *THEME_DAY, "fold_role", "label", "weight")
