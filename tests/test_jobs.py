"""End-to-end job tests, from synthetic CSV exports to output tables and documents."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from stowcast.settings import STANDARD_PRESET, Settings, load_settings
from stowcast.sources import files
from stowcast.sources.tables import read_stored_table

DUPLICATE_CSV_LINE = "2024-01-01,tea,w1,leaf,4,1"


@pytest.fixture
def raw(settings):
    return Path(settings.paths.raw_folder)


def test_standard_preset_matches_default_settings():
    assert load_settings(STANDARD_PRESET) == Settings()


@pytest.mark.parametrize(
    "text", ["[modle]\ntrees = 1", "[model]\ntree = 1", "model = 1"]
)
def test_load_settings_rejects_unknown_keys(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match="Unknown"):
        load_settings(str(tmp_path / "settings.toml"))
