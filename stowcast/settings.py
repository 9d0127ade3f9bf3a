"""Job settings, loaded from a TOML file with one section per dataclass below."""

import math
import tomllib
from dataclasses import dataclass, field, fields, replace
from datetime import date
from pathlib import Path

from stowcast.schema import MEASURES, SERIES_KEYS, WEEK

STANDARD_PRESET = str(Path(__file__).parent / "presets" / "standard.toml")
FULL_SIZE_PRESET = str(Path(__file__).parent / "presets" / "full_size.toml")

DEFAULT_LAGS = (1, 2, 4, 8, 12)
DEFAULT_WINDOWS = (4, 8, 12)
MAX_CSV_COLUMNS = 1_000


@dataclass(frozen=True)
class Paths:
    """Input and output paths, on any file system that Spark supports.

    ``input`` is one CSV file, a folder of CSV files, or a Parquet table named ``*.parquet``; it
    may contain raw lines or weekly rows. If it is unset, jobs use the stored weekly table,
    building it from ``raw_folder`` if it does not exist yet. ``holidays`` is a Parquet calendar
    that overrides the built-in one.
    """

    input: str | None = None
    raw_folder: str = "data/raw"
    holidays: str | None = None
    output: str = "output"

    def table(self, name: str) -> str:
        return f"{self.output}/tables/{name}.parquet"

    def report(self, name: str) -> str:
        return f"{self.output}/reports/{name}"

    def export(self, name: str) -> str:
        return f"{self.output}/exports/{name}"

    @property
    def models(self) -> str:
        return f"{self.output}/models"

    @property
    def run_history(self) -> str:
        return f"{self.output}/runs"

    @property
    def analysis_document(self) -> str:
        return self.report("analysis.json")

    @property
    def metrics_document(self) -> str:
        return self.report("metrics.json")

    @property
    def findings_document(self) -> str:
        return self.report("findings.md")


@dataclass(frozen=True)
class QualitySettings:
    """Column mapping for the data quality checks.

    If ``weekly`` is true, the date column must contain Mondays in ``yyyy-MM-dd`` format; otherwise
    it is parsed as ship dates. A table without the date column is summarised by ``week_column``.
    """

    date_column: str = WEEK
    weekly: bool = True
    target: str = "total_qty"
    measures: tuple[str, ...] = MEASURES
    group_columns: tuple[str, ...] = SERIES_KEYS
    week_column: str = WEEK


@dataclass(frozen=True)
class ValidationSettings:
    """The first holdout week, the number of backtest folds, and input validation limits.

    Training requires at least ``min_span_days`` between the first and last week. Preprocessing
    requires ``min_export_span_days``, so that a wrong input folder cannot overwrite the stored
    history. Input with more than ``max_csv_columns`` distinct column names is rejected, as that
    indicates files without a header row.
    """

    split_date: date = date(2025, 3, 17)
    folds: int = 4
    min_span_days: int = 0
    min_export_span_days: int = 365
    max_csv_columns: int = MAX_CSV_COLUMNS

    def __post_init__(self) -> None:
        if isinstance(self.split_date, str):
            object.__setattr__(self, "split_date", date.fromisoformat(self.split_date))


@dataclass(frozen=True)
class FeatureSettings:
    """Forecast horizon, lags and rolling window sizes, measured in rows within a series."""

    horizon: int = 1
    lags: tuple[int, ...] = DEFAULT_LAGS
    windows: tuple[int, ...] = DEFAULT_WINDOWS

    def __post_init__(self) -> None:
        object.__setattr__(self, "horizon", max(self.horizon, 1))
        object.__setattr__(self, "lags", tuple(self.lags or DEFAULT_LAGS))
        object.__setattr__(self, "windows", tuple(self.windows or DEFAULT_WINDOWS))
        if min(self.windows) < 1:
            raise ValueError("A rolling window must span at least one row")

    @property
    def safe_lags(self) -> tuple[int, ...]:
        """The lags available at forecast time: the horizon itself, then at least one longer lag."""
        longer_lags = sorted({lag for lag in self.lags if lag > self.horizon})
        return (self.horizon, *(longer_lags or [self.horizon + 1]))

    @property
    def history_rows(self) -> int:
        """The number of preceding rows a series needs to compute all features."""
        return max(self.safe_lags[-1], self.horizon + max(self.windows) - 1)


@dataclass(frozen=True)
class ModelSettings:
    """Training settings for the gradient-boosted tree models.

    Each model has exactly ``trees`` trees. With ``start_from_level``, boosting starts from each
    series' trailing mean and the trees fit the residuals. ``key_encoding`` is ``category`` or
    ``indicator`` (see :mod:`stowcast.models.encoding`). Up to ``concurrent_fits`` models are trained
    in parallel; concurrency is reduced for larger training tables.
    """

    targets: tuple[str, ...] = MEASURES
    trees: int = 150
    leaves: int = 15
    learning_rate: float = 0.04
    start_from_level: bool = True
    feature_fraction: float = 0.9
    min_leaf_rows: int = 20
    bins: int = 255
    seed: int = 42
    key_encoding: str = "category"
    concurrent_fits: int = 10

    @property
    def depth(self) -> int:
        """The minimum tree depth that allows ``leaves`` leaves."""
        return max(math.ceil(math.log2(self.leaves)), 1)


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration."""

    paths: Paths = field(default_factory=Paths)
    quality: QualitySettings = field(default_factory=QualitySettings)
    validation: ValidationSettings = field(default_factory=ValidationSettings)
    features: FeatureSettings = field(default_factory=FeatureSettings)
    model: ModelSettings = field(default_factory=ModelSettings)

    def with_paths(self, **paths: str | None) -> "Settings":
        """Return a copy with the given paths overridden."""
        return replace(self, paths=replace(self.paths, **paths))

    def with_features(self, features: FeatureSettings) -> "Settings":
        """Return a copy with the given feature settings, such as those of a saved model."""
        return replace(self, features=features)

    def with_horizon(self, horizon: int) -> "Settings":
        """Return a copy with the forecast horizon set to ``horizon`` weeks."""
        return self.with_features(replace(self.features, horizon=horizon))


def load_settings(path: str) -> Settings:
    """Load a TOML settings file. Missing keys use their defaults; unknown keys raise an error."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    section_types = {section.name: section.type for section in fields(Settings)}
    sections = {}
    for name, values in config.items():
        if name not in section_types or not isinstance(values, dict):
            raise ValueError(f"Unknown section in {path}: {name}")
        unknown_keys = sorted(
            set(values) - {setting.name for setting in fields(section_types[name])}
        )
        if unknown_keys:
            raise ValueError(
                f"Unknown keys in [{name}] of {path}: {', '.join(unknown_keys)}"
            )
        frozen_values = {
            key: tuple(v) if isinstance(v, list) else v for key, v in values.items()
        }
        sections[name] = section_types[name](**frozen_values)
    return Settings(**sections)
